"""Find benchmark passages in documents, verbatim or with a few edits.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m - q + 1 - k * q of its character q-grams with that place, and all of them lie on at most
2 * k + 1 neighbouring diagonals (position in the document less position in the passage). Shared
q-grams are therefore counted in overlapping bands of diagonals. The few bands that reach the
bound are verified by an alignment that only fills in the band.

Texts are compared in lower case, with each run of other characters than letters and digits as
one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.llm.rows import in_small_batches

Q = 12
#: Edits allowed, as a share of a passage's characters.
EDIT_RATE = 0.05
#: Passage characters that are searched for at once: this bounds what is sent to the executors.
BLOCK_CHARS = 1 << 21
#: Document characters that are compared at once.
CHUNK_CHARS = 1 << 18

_OTHER = re.compile(r"[\W_]+")
_FILTER_BITS = 22
_FACTOR = 0x9E3779B97F4A7C15


def normalize(text: str | None) -> str:
    return _OTHER.sub(" ", text.lower()).strip() if isinstance(text, str) else ""


def _grams(text: str) -> np.ndarray:
    """The hash of the q characters that begin at each position."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    size = len(codes) - Q + 1
    if size <= 0:
        return np.empty(0, dtype=np.uint64)
    # doubling: runs of 1, 2, 4, ... characters, joined by the binary digits of q
    total, length, run, width = None, 0, codes, 1
    for digit in reversed(f"{Q:b}"):
        if digit == "1":
            total = run if total is None else total[: len(run) - length] * np.uint64(pow(_FACTOR, width, 1 << 64)) + run[length:]
            length += width
        run = run[:-width] * np.uint64(pow(_FACTOR, width, 1 << 64)) + run[width:]
        width *= 2
    return total[:size] * np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Passages:
    """An index of passages by q-gram. ``edits`` is what each may differ by."""

    ids: np.ndarray
    texts: list[str]
    edits: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray  # sorted
    owner: np.ndarray
    offset: np.ndarray
    filter: np.ndarray

    @classmethod
    def index(cls, ids: list[int], texts: list[str], edit_rate: float) -> Passages:
        sizes = np.array([len(t) for t in texts])
        # never so many edits that a place without any shared q-gram could match
        edits = np.maximum(0, np.minimum((sizes * edit_rate).astype(np.int64), (sizes - Q) // Q))
        parts = [_grams(t) for t in texts]
        grams = np.concatenate(parts)
        order = np.argsort(grams, kind="stable")
        lookup = np.zeros(1 << _FILTER_BITS, dtype=bool)
        lookup[grams >> np.uint64(64 - _FILTER_BITS)] = True
        owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        offset = np.concatenate([np.arange(len(p)) for p in parts])
        return cls(np.array(ids), texts, edits, sizes - Q + 1 - edits * Q, grams[order], owner[order], offset[order], lookup)


def align(passage: str, place: str, shift: int, band: int, most: int) -> tuple[int, int] | None:
    """Fewest edits between ``passage`` and any stretch of ``place``, and where that ends.

    Only diagonals from ``shift`` to ``shift + band`` are filled in; None beyond ``most`` edits.
    """
    far = most + 1
    codes = np.frombuffer(place.encode("utf-32-le", "replace"), dtype=np.uint32)
    width = band + 1
    steps = np.arange(width)
    # cell d of row i: the passage's first i characters against a stretch that ends at i + shift + d
    inside = lambda i: (i + shift + steps >= 0) & (i + shift + steps <= len(codes))
    row = np.where(inside(0), 0, far)
    for i, char in enumerate(np.frombuffer(passage.encode("utf-32-le", "replace"), dtype=np.uint32), 1):
        at = i + shift + steps - 1
        held = (at >= 0) & (at < len(codes))
        same = np.zeros(width, dtype=bool)
        same[held] = codes[at[held]] == char
        new = np.minimum(np.where(held, row + ~same, far), np.append(row[1:] + 1, far))
        new = np.where(inside(i), new, far)
        row = np.minimum(np.minimum.accumulate(new - steps) + steps, far)
        row[~inside(i)] = far
        if row.min() > most:
            return None
    best = int(row.argmin())
    return int(row[best]), len(passage) + shift + best


def search(text: str, known: Passages) -> Iterator[tuple[int, int, int, int]]:
    """(item_id, start, end, edits) for each passage in the normalized ``text``; positions count
    its characters. A passage that occurs repeatedly is reported once, where it fits best."""
    longest = max(map(len, known.texts)) + int(known.edits.max()) + Q
    found: dict[int, tuple[int, int, int]] = {}
    for start in range(0, max(1, len(text) - longest), CHUNK_CHARS):
        part = text[start : start + CHUNK_CHARS + 2 * longest]
        grams = _grams(part)
        at = np.flatnonzero(known.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        first, last = (np.searchsorted(known.grams, grams[at], side) for side in ("left", "right"))
        times = last - first
        if not times.any():
            continue
        entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        owner, diagonal = known.owner[entry], np.repeat(at, times) - known.offset[entry]
        step = 2 * known.edits[owner] + 1
        band = diagonal // step
        # every q-gram counts in its band and in the one before, which reaches over it by half
        keys, counts = np.unique(np.stack([np.tile(owner, 2), np.concatenate([band, band - 1])]), axis=1, return_counts=True)
        for (item, low), shared in zip(keys.T, counts):
            most = int(known.edits[item])
            if shared < known.bounds[item] or found.get(item, (most + 1,))[0] == 0:
                continue
            width = 2 * most + 1
            shift, passage = int(low) * width, known.texts[item]
            begin = max(0, shift - most)
            place = part[begin : shift + 2 * width + len(passage) + most]
            whole = place.find(passage)
            fit = (0, whole + len(passage)) if whole >= 0 else align(passage, place, shift - begin - most, 2 * width + 2 * most, most)
            if fit and fit[0] < found.get(item, (most + 1,))[0]:
                end = start + begin + fit[1]
                found[item] = (fit[0], max(0, end - len(passage)), end)
    for item, (edits, begin, end) in sorted(found.items()):
        yield int(known.ids[item]), begin, end, edits


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator():
        text = normalize(row["text"])
        if len(text) < Q:
            continue
        if ids and size + len(text) > BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(text)
        size += len(text)
    if ids:
        yield ids, texts


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The benchmark items that occur in documents: (doc_id, item_id, start, end, edits).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item may differ from its
    place by ``edit_rate`` of its characters. Items of fewer than 12 normalized characters are
    too short to tell anything and are skipped, like nulls. A benchmark too large to be sent
    out whole is searched for in blocks, one pass over the documents for each.
    """
    spark = in_small_batches(docs).sparkSession
    schema = "doc_id long, item_id long, start long, end long, edits int"
    found = spark.createDataFrame([], schema)
    for ids, texts in _blocks(benchmark):
        sent = spark.sparkContext.broadcast(Passages.index(ids, texts, edit_rate))

        def scan(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"], batch["text"]) if text for hit in search(normalize(text), sent.value)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        found = found.unionByName(docs.select("doc_id", "text").mapInPandas(scan, schema))
    return found


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and its edits."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = find_passages(docs, benchmark, edit_rate).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
