"""Reading the service's tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprobe.functions.nulls import normalize_nulls


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def clean_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with placeholder tokens and NaN turned into nulls."""
    return normalize_nulls(read_table(spark, data_dir, name))
