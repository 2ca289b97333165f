"""The profile report: eight sections of a table's profile as one JSON document.

Sections, in order: data_info, null_percentages, descriptive_statistics,
correlation_matrix, skewness, outlier_summary, unique_values, sample_data. Each section is
built from a per-column result (bounded by the table's width) folded into one row, so the
document is assembled on the executors and written as text; no data passes through the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprobe.functions.rounding import round2
from tabprobe.operators import profile as P


def _fold(df: DataFrame, key: str, value, name: str) -> DataFrame:
    """One row: a map from ``key`` to ``value`` over the rows of a per-column result."""
    return df.agg(F.map_from_entries(F.collect_list(F.struct(F.col(key), value))).alias(name))


def profile_report(df: DataFrame, order_by: Sequence[str], sample_rows: int = 5) -> DataFrame:
    """One row, one column ``report``: the JSON document of the eight profile sections."""
    numeric = P.numeric_columns(df)
    info = P.column_info(df)
    size = P.data_size(df)
    data_info = (
        info.agg(
            F.collect_list(F.struct(F.col("column_name").alias("name"), "non_null_count", "dtype")).alias("columns"),
            F.first("total_rows").alias("total_rows"),
        )
        .transform(lambda t: P.attach_row(t, size.agg(F.first("total_bytes").alias("memory_usage"))))
        .select(F.struct("columns", "total_rows", "memory_usage").alias("data_info"))
    )
    nulls = _fold(P.null_percentages(df), "column_name", round2(F.col("null_pct")), "null_percentages")
    desc = P.describe_numeric(df)
    describe = _fold(
        desc,
        "column_name",
        F.struct(
            F.col("n").cast("double").alias("count"),
            *[round2(F.col(c)).alias(a) for c, a in
              [("mean", "mean"), ("std", "std"), ("min", "min"), ("q1", "25%"), ("median", "50%"), ("q3", "75%"), ("max", "max")]],
        ),
        "descriptive_statistics",
    )
    corr = P.correlation_matrix(df, numeric)
    corr_map = (
        corr.groupBy("x")
        .agg(F.map_from_entries(F.collect_list(F.struct("y", round2(F.col("r"))))).alias("_m"))
        .transform(lambda t: _fold(t, "x", F.col("_m"), "correlation_matrix"))
    )
    skew = _fold(P.skewness(df), "column_name", round2(F.col("skew")), "skewness")
    outl = _fold(
        P.outlier_summary(df),
        "column_name",
        F.struct(
            round2(F.col("q1")).alias("Q1"), round2(F.col("q3")).alias("Q3"), round2(F.col("iqr")).alias("IQR"),
            "outlier_count", round2(F.col("outlier_ratio")).alias("outlier_ratio"),
            round2(F.col("mean_val")).alias("mean_val"), round2(F.col("std_val")).alias("std_val"),
            "max_val", round2(F.col("max_z_score")).alias("max_z_score"),
        ),
        "outlier_summary",
    )
    uniq = _fold(
        P.cardinality_flags(df), "column_name", F.struct(F.col("n_unique").alias("count"), "flag"), "unique_values"
    )
    sample = P.preview_rows(df, order_by, sample_rows).agg(
        F.collect_list(F.struct(*[F.col(P.quote(c)) for c in df.columns])).alias("sample_data")
    )
    doc = data_info
    for part in (nulls, describe, corr_map, skew, outl, uniq, sample):
        doc = P.attach_row(doc, part)
    sections = ["data_info", "null_percentages", "descriptive_statistics", "correlation_matrix", "skewness",
                "outlier_summary", "unique_values", "sample_data"]
    return doc.select(F.to_json(F.struct(*sections), {"ignoreNullFields": "false"}).alias("report"))
