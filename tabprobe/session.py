"""Session helpers: a local session for tests and tools, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tabprobe") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: the context's own checkpoint folder if it has
    one, else the one named by ``spark.checkpoint.dir``.

    On a cluster one of the two must be set, to storage that all executors share; without it
    this raises. Only a local session gets a fresh temporary folder, recorded in the session
    so that later calls agree.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tabprobe-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, cutting its lineage.

    Used where one expensive intermediate feeds several branches of a plan: a lost executor
    re-reads it from shared storage instead of recomputing it.

    A checkpoint keeps the size that the planner guessed before, which takes a whole file's text
    for a short string. What is made from it would be broadcast through the driver at any size, so
    joins with it are always merged.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True).hint("merge")


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """Like ``materialize``, but as compressed column files: for wide or large intermediates
    of which later steps read only some columns."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
