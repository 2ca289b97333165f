"""Drop lines that many documents repeat, and keep that decision reversible.

Every document's distinct line keys are kept as references (key, doc_id). Counting them gives an
exact table of how many documents hold a key and which of them is the last. The keys held by
enough documents go into cuckoo filters, one per shard of the keys. A filter takes insertions
and deletions, and tells in a few memory reads that a line is certainly not repeated, so only
the few lines it lets through are joined with the exact table. Deleting documents removes their
references, recounts the keys they held and takes the keys that are no longer repeated out of
the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.llm.rows import in_small_batches, packed, unpacked
from tabprobe.session import stored

BLANKS = " \t\n\x0b\f\r"
MIN_CHARS = 20
MIN_DOCS = 3
#: Keys that one filter shard is made for, and slots in each of its buckets.
SHARD_KEYS = 1 << 15
SLOTS = 4
#: Filters larger than this together are not broadcast; all lines then join the exact table.
MAX_FILTER_BYTES = 64 << 20

_REFERENCE = "key_hi long, key_lo long, doc_id long"


def line_key(line: str, min_chars: int = MIN_CHARS) -> tuple[int, int] | None:
    """128 bits that identify a line up to blanks at its ends and the case of A-Z; None if short."""
    line = line.strip(BLANKS)
    if len(line) < min_chars:
        return None
    digest = xxhash.xxh3_128_intdigest(line.encode("utf-8", "replace").lower())
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return signed(digest >> 64), signed(digest & ((1 << 64) - 1))


def references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row for each document and distinct line key: (key_hi, key_lo, doc_id)."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (*key, doc_id)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                if isinstance(text, str)
                for key in {line_key(line, min_chars) for line in text.split("\n")} - {None}
            ]
            yield pd.DataFrame(rows, columns=["key_hi", "key_lo", "doc_id"]).astype("int64")

    return in_small_batches(docs).select("doc_id", "text").mapInPandas(keys, _REFERENCE)


def count_references(refs: DataFrame) -> DataFrame:
    """The exact table: per key, the number of documents that hold it and the largest doc_id."""
    return refs.groupBy("key_hi", "key_lo").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))


class CuckooFilter:
    """Approximate set of 64-bit keys: no false negatives, about one false positive in 8,000.

    A key's 16-bit fingerprint lies in one of two buckets, each of which gives the other by way
    of the fingerprint. An insertion into full buckets moves a resident on; when that fails
    after many moves, the table doubles in the caller's ``build``.
    """

    def __init__(self, buckets: int, table: np.ndarray | None = None):
        self.mask = buckets - 1
        self.table = np.zeros((buckets, SLOTS), dtype=np.uint16) if table is None else table

    @classmethod
    def build(cls, keys: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(3, int(len(keys) / SLOTS / 0.8).bit_length())
        while True:
            made = cls(buckets)
            if all(made.insert(int(k)) for k in keys):
                return made
            buckets *= 2

    def _place(self, key):
        """Fingerprint and both buckets, for one key or an array of them."""
        key = np.asarray(key, dtype=np.int64).view(np.uint64)
        mark = (key >> np.uint64(48)).astype(np.int64)
        mark = np.where(mark == 0, 1, mark)
        first = (key & np.uint64(0xFFFFFFFF)).astype(np.int64) & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket, mark):
        return bucket ^ ((mark * 0x5BD1E995) & self.mask)

    def insert(self, key: int) -> bool:
        mark, first, second = map(int, self._place(key))
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = second
        for turn in range(500):
            slot = turn % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = int(self._other(bucket, mark))
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def delete(self, key: int) -> bool:
        """Take out one copy of a key that was inserted."""
        mark, first, second = map(int, self._place(key))
        for bucket in (first, second):
            found = np.flatnonzero(self.table[bucket] == mark)
            if len(found):
                self.table[bucket, found[0]] = 0
                return True
        return False

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self._place(keys)
        mark = mark.astype(np.uint16)[:, None]
        return (self.table[first] == mark).any(axis=1) | (self.table[second] == mark).any(axis=1)


@dataclass(frozen=True)
class LineIndex:
    """References, the exact table of repeated keys and its filters; all are stored tables."""

    references: DataFrame
    repeated: DataFrame  # key_hi, key_lo, n_docs, last_doc
    filters: DataFrame  # shard, buckets, cells
    shards: int
    min_docs: int = MIN_DOCS
    min_chars: int = MIN_CHARS


def _shard(shards: int):
    return F.pmod(F.col("key_lo"), F.lit(shards))


def _build_filters(repeated: DataFrame, shards: int) -> DataFrame:
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.build(rows["key_hi"].to_numpy())
        return pd.DataFrame({"shard": [int(rows["shard"].iloc[0])], "buckets": [made.mask + 1], "cells": [made.table.tobytes()]})

    return repeated.select(_shard(shards).alias("shard"), "key_hi").groupBy("shard").applyInPandas(
        build, "shard long, buckets long, cells binary"
    )


def build_index(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, keep_references: bool = True) -> LineIndex:
    """Index all lines of ``docs`` (doc_id, text).

    Without ``keep_references`` nothing is stored but the repeated keys; the index can then
    drop lines, but takes no further documents and no deletions.
    """
    refs = references(docs, min_chars)
    refs = stored(refs, "line-references") if keep_references else refs
    repeated = stored(count_references(refs).where(F.col("n_docs") >= min_docs), "repeated-lines")
    shards = max(1, -(-repeated.count() // SHARD_KEYS))
    return LineIndex(refs, repeated, stored(_build_filters(repeated, shards), "line-filters"), shards, min_docs, min_chars)


def _with_changes(index: LineIndex, refs: DataFrame, touched: DataFrame) -> LineIndex:
    """Recount the touched keys (key_hi, key_lo) over the new references, and correct the filters."""
    keys = ["key_hi", "key_lo"]
    now = stored(count_references(refs.join(touched, keys, "left_semi")).where(F.col("n_docs") >= index.min_docs), "recounted-lines")
    repeated = stored(index.repeated.join(touched, keys, "left_anti").unionByName(now), "repeated-lines")
    before = index.repeated.select(*keys)
    changes = (
        now.select(*keys).join(before, keys, "left_anti").withColumn("added", F.lit(True))
        .unionByName(before.join(touched, keys, "left_semi").join(now, keys, "left_anti").withColumn("added", F.lit(False)))
        .select(_shard(index.shards).alias("shard"), "key_hi", "added")
    )

    def correct(old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        shard = int((old if len(old) else rows)["shard"].iloc[0])
        if len(old):
            cells = np.frombuffer(old["cells"].iloc[0], dtype=np.uint16).reshape(-1, SLOTS).copy()
            held = CuckooFilter(int(old["buckets"].iloc[0]), cells)
        else:
            held = CuckooFilter.build(np.empty(0, dtype=np.int64))
        for key in rows.loc[~rows["added"].astype(bool), "key_hi"] if len(rows) else ():
            held.delete(int(key))
        for key in rows.loc[rows["added"].astype(bool), "key_hi"] if len(rows) else ():
            if not held.insert(int(key)):
                return pd.DataFrame({"shard": [shard], "buckets": [0], "cells": [b""]})
        return pd.DataFrame({"shard": [shard], "buckets": [held.mask + 1], "cells": [held.table.tobytes()]})

    filters = stored(index.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(correct, index.filters.schema), "line-filters")
    full = filters.where("buckets = 0").select("shard")
    if not full.isEmpty():  # larger ones are built from the exact table
        crowded = repeated.withColumn("shard", _shard(index.shards)).join(F.broadcast(full), "shard", "left_semi").drop("shard")
        filters = stored(filters.where("buckets > 0").unionByName(_build_filters(crowded, index.shards)), "line-filters")
    return replace(index, references=refs, repeated=repeated, filters=filters)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after ``docs``, whose ids it must not hold yet, have come in."""
    new = stored(references(docs, index.min_chars), "line-references")
    return _with_changes(index, index.references.unionByName(new), new.select("key_hi", "key_lo").distinct())


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``ids`` (doc_id) had never been added."""
    gone = index.references.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
    kept = stored(index.references.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select("key_hi", "key_lo", "doc_id"), "line-references")
    return _with_changes(index, kept, stored(gone.select("key_hi", "key_lo").distinct(), "deleted-lines"))


def _suspects(docs: DataFrame, index: LineIndex) -> DataFrame:
    """The references of ``docs`` that a filter lets through; all, if the filters are too large to send out."""
    refs = references(docs, index.min_chars)
    if (index.filters.agg(F.sum(F.length("cells"))).first()[0] or 0) > MAX_FILTER_BYTES:
        return refs
    shards = index.shards
    sent = docs.sparkSession.sparkContext.broadcast({r["shard"]: (r["buckets"], bytes(r["cells"])) for r in index.filters.collect()})

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {s: CuckooFilter(n, np.frombuffer(cells, dtype=np.uint16).reshape(-1, SLOTS)) for s, (n, cells) in sent.value.items()}
        for rows in batches:
            hit = np.zeros(len(rows), dtype=bool)
            shard = rows["key_lo"].to_numpy() % shards
            for s, one in held.items():
                at = np.flatnonzero(shard == s)
                hit[at] = one.may_contain(rows["key_hi"].to_numpy()[at])
            yield rows[hit]

    return refs.mapInPandas(probe, _REFERENCE)


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` with ``text`` cleaned, and the columns ``n_lines`` (before) and ``n_dropped``.

    A document loses every line whose key the index counts in at least ``min_docs`` documents,
    unless it is the last of them by doc_id. The other lines stay in order. A null text is one
    empty line and becomes empty.
    """
    keys = ["key_hi", "key_lo"]
    lost = (
        _suspects(docs, index).join(index.repeated, keys).where("doc_id <> last_doc")
        .groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct(*keys)).alias("lost"))
    )
    min_chars = index.min_chars

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, lost):
            lines = (text if isinstance(text, str) else "").split("\n")
            kept = lines
            if keys is not None:
                drop = {(k["key_hi"], k["key_lo"]) for k in keys}
                kept = [line for line in lines if line_key(line, min_chars) not in drop]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    rows = packed(docs).join(lost, F.col("row.doc_id") == F.col("id"), "left").withColumn("clean", clean("row.text", "lost"))
    return unpacked(rows, docs.columns, {name: F.col(f"clean.{name}") for name in ("text", "n_lines", "n_dropped")})


def repeated_lines_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many are dropped as repeated, and a digest of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, build_index(docs, keep_references=False))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
