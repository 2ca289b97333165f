"""Loads, re-sends and late arrivals of records delivered in uploads.

Records arrive in uploads (file loads). The same upload may be loaded twice (verbatim
copies), a record may be sent again in a later upload with corrected values (a newer
version), and some records are loaded long after the event they describe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprobe.functions.nulls import quote


def _c(n):
    return F.col(quote(n))


def latest_versions(batch: DataFrame, key: str, loaded: str, upload: str) -> DataFrame:
    """One row per key: the row of the latest load (ties to the larger upload), plus
    ``_uploads``, the set of uploads that delivered the key.

    One shuffle by key; each key's rows are few (its versions), so no group is large.
    """
    cols = batch.columns
    return batch.groupBy(_c(key).alias(key)).agg(
        F.max_by(F.struct(*[_c(c) for c in cols]), F.struct(_c(loaded), _c(upload))).alias("_row"),
        F.collect_set(_c(upload)).alias("_uploads"),
    ).select(*[F.col("_row")[c].alias(c) for c in cols], "_uploads")


def merge_versions(current: DataFrame | None, batch: DataFrame, key: str, loaded: str, upload: str) -> DataFrame:
    """Upsert a batch of loaded rows into the current-version table, keyed by ``key``.

    ``current`` is a previous result of this function (or None). A row replaces the
    current one when its (loaded, upload) is larger; the uploads seen are united, so
    merging a batch that was already merged leaves the table unchanged.
    """
    incoming = latest_versions(batch, key, loaded, upload)
    if current is None:
        return incoming
    cols = [c for c in incoming.columns if c != "_uploads"]
    a = current.select(_c(key).alias("_k"), F.struct(*[_c(c) for c in cols]).alias("_a"), F.col("_uploads").alias("_ua"))
    b = incoming.select(_c(key).alias("_k"), F.struct(*[_c(c) for c in cols]).alias("_b"), F.col("_uploads").alias("_ub"))
    j = a.join(b, "_k", "full_outer")
    newer = F.col("_a").isNull() | (
        F.col("_b").isNotNull()
        & (F.struct(F.col("_b")[loaded], F.col("_b")[upload]) > F.struct(F.col("_a")[loaded], F.col("_a")[upload]))
    )
    row = F.when(newer, F.col("_b")).otherwise(F.col("_a"))
    uploads = F.array_sort(F.array_union(F.coalesce("_ua", F.array()), F.coalesce("_ub", F.array())))
    return j.select(*[row[c].alias(c) for c in cols], uploads.alias("_uploads"))


def with_version_count(table: DataFrame, name: str = "versions") -> DataFrame:
    """Replace the hidden upload set by the number of distinct uploads of each key."""
    return table.withColumn(name, F.size("_uploads").cast("bigint")).drop("_uploads")


def duplicate_rows_by_upload(df: DataFrame, key: str, upload: str) -> DataFrame:
    """upload, n_rows, n_distinct, n_repeats, n_resent per upload.

    Copies are rows equal in every column (nulls equal, NaN equal). n_resent counts the
    upload's distinct keys that another upload also delivered.
    """
    rows = df.groupBy(_c(upload).alias(upload)).agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = df.groupBy(*[_c(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    n_distinct = distinct.groupBy(_c(upload).alias(upload)).agg(F.count(F.lit(1)).alias("n_distinct"))
    pairs = df.select(_c(key).alias("_k"), _c(upload).alias(upload)).distinct()
    multi = pairs.groupBy("_k").agg(F.count(F.lit(1)).alias("_m"))
    resent = pairs.join(multi, "_k").groupBy(upload).agg(F.count_if(F.col("_m") > 1).alias("n_resent"))
    return (
        rows.join(n_distinct, upload)
        .join(resent, upload)
        .select(upload, "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"), "n_resent")
    )


def late_arrivals(df: DataFrame, upload: str, loaded: str, event_ts: str, late_days: float = 30.0) -> DataFrame:
    """upload, loaded, n_rows, n_late, n_unknown, max_lag_days per upload.

    lag = loaded - event time; late means over ``late_days`` days; unknown means no event
    time. One aggregation.
    """
    lag_us = F.unix_micros(_c(loaded)) - F.unix_micros(_c(event_ts))
    limit_us = int(round(late_days * 86400 * 1_000_000))
    return df.groupBy(_c(upload).alias(upload)).agg(
        F.max(_c(loaded)).alias(loaded),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag_us > F.lit(limit_us)).alias("n_late"),
        F.count_if(_c(event_ts).isNull()).alias("n_unknown"),
        (F.max(lag_us) / 86400e6).alias("max_lag_days"),
    )


def keep_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[_c(c) for c in columns])


def monthly_trends(df: DataFrame, time: str, measures: list[str]) -> DataFrame:
    """month, metric, n, value, change: the mean of each measure in each UTC month of ``time``.

    ``change`` is the difference from the calendar month directly before, null if that month
    has no rows or either mean is null. Rows without a time are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(time).cast("timestamp")) / 86400000000).cast("int"))
    values = df.where(F.col(time).isNotNull()).select(F.trunc(day, "month").alias("month"), *[F.col(m).cast("double").alias(m) for m in measures])
    means = values.unpivot(["month"], measures, "metric", "value").groupBy("month", "metric").agg(
        F.count("value").alias("n"), F.avg("value").alias("value")
    )
    earlier = Window.partitionBy("metric").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return means.withColumn("change", F.when(follows, F.col("value") - F.lag("value").over(earlier)))
