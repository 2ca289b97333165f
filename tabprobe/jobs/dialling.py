"""Jobs over the dial attempts that automatic diallers log."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.operators.quantiles import exact_quantiles, join_on

MEASURES = ["ring_seconds", "wait_seconds", "talk_seconds", "cost"]


def dial_quartiles_by_upload(spark, data_dir):
    """upload_id, column_name, n, q1, median, q3: exact quartiles of every measure of each upload.

    Null and NaN are missing. An upload without any value of a measure has n = 0 and null quartiles.
    """
    attempts = read_table(spark, data_dir, "dial_attempts").select("upload_id", *[F.col(m).cast("double") for m in MEASURES])
    keys = ["upload_id", "column_name"]
    values = attempts.unpivot(["upload_id"], MEASURES, "column_name", "value").where(F.col("value").isNotNull() & ~F.isnan("value"))
    quartiles = exact_quantiles(values, keys, (0.25, 0.5, 0.75))
    groups = attempts.select("upload_id").distinct().select("upload_id", F.explode(F.array(*map(F.lit, MEASURES))).alias("column_name"))
    return join_on(groups, quartiles, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *[F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    )
