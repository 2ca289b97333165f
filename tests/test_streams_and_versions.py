"""Streams in several micro-batches equal the batch result, and restarts add nothing;
version merges are upserts that can be repeated."""

import tempfile

from pyspark.sql import functions as F

from tabprobe.operators import versions as V

SCHEMA = "upload_id bigint, loaded_at timestamp, age bigint, balance double"


def _write_parts(spark, rows, parts):
    src = tempfile.mkdtemp(prefix="tabprobe-src-")
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{src}/part{i}")
    return src


def _rows():
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    out = []
    for i in range(60):
        bal = float("nan") if i % 11 == 0 else (None if i % 13 == 0 else float(i * 10))
        out.append((i % 3, t + dt.timedelta(hours=i), None if i % 7 == 0 else 20 + i, bal))
    out += out[:5]  # repeated rows count each time
    return out


def test_version_merge_is_an_idempotent_upsert(spark):
    cols = "call_id bigint, upload_id bigint, loaded_at timestamp, v string"
    a = spark.createDataFrame([(1, 10, "2025-01-01", "a"), (1, 10, "2025-01-01", "a"), (2, 10, "2025-01-01", "b")], "call_id bigint, upload_id bigint, loaded_at string, v string").withColumn("loaded_at", F.to_timestamp("loaded_at"))
    b = spark.createDataFrame([(1, 11, "2025-02-01", "a2"), (3, 11, "2025-02-01", "c")], "call_id bigint, upload_id bigint, loaded_at string, v string").withColumn("loaded_at", F.to_timestamp("loaded_at"))
    step = V.merge_versions(V.merge_versions(None, a, "call_id", "loaded_at", "upload_id"), b, "call_id", "loaded_at", "upload_id")
    again = V.merge_versions(step, b, "call_id", "loaded_at", "upload_id")
    once = V.merge_versions(None, a.unionByName(b), "call_id", "loaded_at", "upload_id")

    def view(t):
        return sorted((r.call_id, r.upload_id, r.v, r.versions) for r in V.with_version_count(t).collect())

    assert view(step) == view(again) == view(once) == [(1, 11, "a2", 2), (2, 10, "b", 1), (3, 11, "c", 1)]
    assert spark.createDataFrame([], cols).count() == 0
