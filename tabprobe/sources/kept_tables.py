"""Result tables that stay from run to run.

A table is a folder with one subfolder per version, whose names sort by the time they were
begun. Readers take the newest version that was finished, so a new version replaces the one
before it all at once, and a run that fails halfway changes nothing. Old versions stay until
someone removes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tabprobe.session import checkpoint_root


def folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where the table ``name`` made from the tables in ``data_dir`` is kept."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tabprobe/tables/{source}/{name}"


def new_version(path: str) -> str:
    return f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_version(spark: SparkSession, path: str, last: str = "") -> str | None:
    """The newest finished version's folder; ``last`` is the part of it that is written last."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    at = files.Path(path)
    store = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(at):
        return None
    for name in sorted((entry.getPath().getName() for entry in store.listStatus(at)), reverse=True):
        if store.exists(files.Path(f"{path}/{name}/{last}/_SUCCESS" if last else f"{path}/{name}/_SUCCESS")):
            return f"{path}/{name}"
    return None


def read_newest(spark: SparkSession, path: str) -> DataFrame | None:
    version = newest_version(spark, path)
    return spark.read.parquet(version) if version else None


def replace(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table's new version and read it back."""
    version = new_version(path)
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)
