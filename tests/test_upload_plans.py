"""Default plans, heatmaps and dictionary matches of uploads, and monthly trends, on made-up rows."""

import datetime as dt

import pytest

from tabprobe.operators.versions import monthly_trends
from tabprobe.sources import dictionaries
from tabprobe.sources.dictionaries import match_dictionaries

PLAN = "request_id long, origin string, target_col string, numerical_features array<string>, categorical_features array<string>"


def test_dictionary_match_prefers_coverage_then_brevity(spark):
    columns = spark.createDataFrame([(1, c) for c in "abc"] + [(2, "other")], "file_id long, column_name string")
    fields = {10: "ab", 11: "abz", 12: "c", 13: "ba"}
    entries = spark.createDataFrame([(d, f) for d, names in fields.items() for f in names], "file_id long, field string")
    lone = spark.createDataFrame([(5, 1), (6, 2), (7, 3)], "message_id long, dataset_file_id long")
    found = match_dictionaries(lone, columns, entries).collect()
    assert sorted(tuple(r) for r in found) == [(5, 1, 13, 3, 2), (6, 2, None, 1, 0)]


def test_dictionaries_match_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(dictionaries, "BLOCK", 2)
    columns = spark.createDataFrame([(d, f"c{i}") for d in range(9) for i in range(d, d + 3)], "file_id long, column_name string")
    entries = spark.createDataFrame([(100 + d, f"c{i}") for d in range(0, 9, 2) for i in range(d, d + 3)], "file_id long, field string")
    lone = spark.createDataFrame([(d, d) for d in range(9)], "message_id long, dataset_file_id long")
    found = {r.message_id: (r.dictionary_file_id, r.n_described) for r in match_dictionaries(lone, columns, entries).collect()}
    assert found == {d: (100 + d, 3) if d % 2 == 0 else (min(101 + d, 108), 2) for d in range(9)}


def test_monthly_change_never_bridges_a_gap(spark):
    days = [(1, 5, 1.0), (1, 9, 3.0), (2, 1, 5.0), (4, 1, 9.0), (5, 1, None)]
    rows = [(dt.datetime(2024, m, d, 12), v) for m, d, v in days] + [(None, 100.0)]
    got = monthly_trends(spark.createDataFrame(rows, "at timestamp, size double"), "at", ["size"]).orderBy("month").collect()
    assert [(r.month.month, r.n, r.value, r.change) for r in got] == [(1, 2, 2.0, None), (2, 1, 5.0, 3.0), (4, 1, 9.0, None), (5, 0, None, None)]
