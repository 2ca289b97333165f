"""Prepare a corpus for training: from raw documents to a deduplicated, clean and weighted set.

STAGES lists the steps in order. Each takes (spark, docs, data_dir) and returns the documents
that it keeps, with the columns of the documents table; the last adds how often to use each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.llm.decontaminate import drop_contaminated
from tabprobe.llm.language import UNDETERMINED, identify_languages, train
from tabprobe.llm.line_dedup import build_index, drop_repeated_lines
from tabprobe.llm.mixing import label_domains, mix_documents
from tabprobe.llm.near_duplicates import near_duplicate_groups
from tabprobe.session import stored

#: Probability of the likeliest language below which a document is rejected.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents without letters or without a clear language."""
    judged = identify_languages(docs.select("doc_id", "text"), train(docs))
    known = judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return docs.join(known.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that many documents repeat, and documents of which nothing is left then."""
    cleaned = drop_repeated_lines(docs, build_index(docs, keep_references=False))
    left = cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest doc_id."""
    kept = near_duplicate_groups(docs).where("doc_id = component_id")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Weight the documents to the domains' target shares; those used zero times go."""
    return mix_documents(docs, label_domains(read_table(spark, data_dir, "labels"))).where("copies > 0")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_common_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
