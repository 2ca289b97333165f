"""Preparation of text corpora for training language models.

Each module is one operation over a table of documents, pages or vectors, with a function that
runs it on the stored tables.
"""
