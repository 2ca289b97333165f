"""Near-duplicate documents by HyperMinHash sketches, banding and an exact check.

Each document's distinct word shingles are hashed once per register; a register keeps only the
leading-zero count and the first mantissa bits of the smallest hash, 16 bits in all. Every
register sees all shingles, so short documents fill their registers too. Documents whose
registers agree in a whole band meet in a bucket. There each is compared with one pivot: first
by the registers, corrected for chance agreement of compressed values, then on the full sets.

A bucket never emits all of its pairs. Confirmed links merge documents into groups; a bucket
that still spans several groups gets a new pivot in the next round, a member of its smallest
group. When a round confirms no further link, all pairs that share a bucket but still lie in
different groups are compared, in tiles of bounded size that emit only links. Copies with equal
shingle sets collapse to one row before all this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.llm.groups import connected_groups
from tabprobe.llm.rows import having_ids, in_small_batches
from tabprobe.llm.words import chunks, mix, shingle_hashes, word_hashes
from tabprobe.session import stored

BANDS = 20
ROWS = 4
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Chance that two different minima compress to the same register value, for sets of one size.
COLLISION = 0.1699 / (1 << MANTISSA_BITS)
#: Standard errors by which an estimate may fall short of the threshold and still be checked.
SLACK = 5.0
#: Documents, and shingles of theirs, in each part of a bucket whose pairs are all compared.
PART_DOCUMENTS = 256
PART_SHINGLES = 1 << 18

_seeds = np.random.default_rng(7)
_FLIPS = _seeds.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)
_FACTORS = _seeds.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)


def compress(minima: np.ndarray) -> np.ndarray:
    """Leading-zero count and mantissa bits of 64-bit values, as one number below 2**16.

    A double holds just these as exponent and fraction.
    """
    bits = np.maximum(minima, np.uint64(1)).astype(np.float64).view(np.int64)
    return (bits >> (52 - MANTISSA_BITS)) - (1023 << MANTISSA_BITS)


def _distinct(part: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, sorted, and the offsets of the texts."""
    hashes, offsets = shingle_hashes(*word_hashes(part), width)
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return (np.concatenate(sets) if sets else hashes), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit digest of the shingle set, its registers and
    band keys. The last two are null for a document without words."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for start, part in chunks(batch["text"].tolist()):
                hashes, offsets = _distinct(part, width)
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                out = pd.DataFrame({"doc_id": ids[start : start + len(part)], "n_shingles": sizes})
                digests = np.zeros((2, len(part)), dtype=np.uint64)
                registers, bands = np.full(len(part), None, dtype=object), np.full(len(part), None, dtype=object)
                if len(full):
                    starts = offsets[full]
                    digests[0, full] = np.add.reduceat(mix(hashes), starts)
                    digests[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts)
                    values = np.stack([compress(np.minimum.reduceat((hashes ^ x) * y, starts)) for x, y in zip(_FLIPS, _FACTORS)], axis=1)
                    keys = np.zeros((len(full), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for i in range(ROWS):
                        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + values[:, i::ROWS].astype(np.uint64))
                    for at, row, key in zip(full, values.astype(np.uint16).view(np.int16), keys.view(np.int64)):
                        registers[at], bands[at] = row, key
                out["digest_a"], out["digest_b"] = digests.view(np.int64)
                out["registers"], out["bands"] = registers, bands
                yield out

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, digest_a long, digest_b long, registers array<short>, bands array<long>"
    )


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id and the array of its distinct shingle hashes."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for start, part in chunks(batch["text"].tolist()):
                hashes, offsets = _distinct(part, width)
                sets = [hashes[a:b].view(np.int64) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pd.DataFrame({"doc_id": ids[start : start + len(part)], "shingles": sets})

    return docs.select("doc_id", "text").mapInPandas(collect, "doc_id long, shingles array<long>")


def _estimate(a, b):
    """Jaccard similarity estimated from two register arrays, less what agrees by chance."""
    agree = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    return (agree / F.lit(REGISTERS) - F.lit(COLLISION)) / F.lit(1 - COLLISION)


def _least(percent: int) -> float:
    """The lowest estimate at which a pair is still checked on its full sets."""
    share = percent / 100
    return share - SLACK * (share * (1 - share) / REGISTERS) ** 0.5


def _confirmed(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("registers").alias(f"r_{name}"))
    likely = stored(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .where(_estimate(F.col("r_a"), F.col("r_b")) >= _least(percent))
        .select("a", "b", "n_a", "n_b"),
        "likely-pairs",
    )
    wanted = stored(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "likely-documents")
    sets = stored(shingle_sets(having_ids(docs, wanted), width), "shingle-sets")
    both = F.size(F.array_intersect("s_a", "s_b"))
    return (
        likely.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("s_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("s_b")), "b")
        .where(both * 100 >= (F.col("n_a") + F.col("n_b") - both) * percent)
        .select("a", "b")
    )


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each tile, which come one after another but may lie in several batches."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pd.concat([held, batch])
        tile = rows["tile"].to_numpy()
        starts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist()]
        for a, b in zip(starts[:-1], starts[1:]):
            yield rows.iloc[a:b]
        held = rows.iloc[starts[-1] :]
    if held is not None:
        yield held


def _likely_in_tile(tile: pd.DataFrame, group: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row with the later rows that may be linked with it and lie in other groups.

    ``group`` may change between steps. A pair that shares several bands counts in the first one.
    """
    registers = np.stack(tile["registers"].to_numpy())
    sizes, part, other = (tile[c].to_numpy() for c in ("n_shingles", "part", "other"))
    band = tile["at"].iloc[0]
    fewest = REGISTERS * (_least(percent) * (1 - COLLISION) + COLLISION)
    for x in range(len(tile) - 1):
        later = x + 1 + np.flatnonzero((group[x + 1 :] != group[x]) & (other[x + 1 :] == part[x]))
        later = later[np.minimum(sizes[later], sizes[x]) * 100 >= np.maximum(sizes[later], sizes[x]) * percent]
        if len(later):
            same = registers[later] == registers[x]
            first = same.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
            later = later[(same.sum(axis=1) >= fewest) & (first == band)]
            if len(later):
                yield x, later


def _links_between_groups(members: DataFrame, sketches: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join all groups of ``members`` (at, band, doc_id, group) which any pair in
    a bucket links.

    A bucket's members are dealt to parts, and each two parts meet in a tile. So a member is
    copied once per part, not once per pair.
    """
    rows = members.join(sketches.select("doc_id", "n_shingles", "registers"), "doc_id")
    parts = F.ceil(F.greatest(F.count("*") / PART_DOCUMENTS, F.sum("n_shingles") / PART_SHINGLES)).cast("int")
    # the only pair of a bucket of two has been compared with its pivot
    mixed = rows.groupBy("band").agg(parts.alias("parts"), F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    tiled = rows.join(mixed.where("low < high and n > 2").select("band", "parts"), "band").select(
        "*", F.pmod(F.xxhash64("doc_id", "band"), "parts").cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ).select(F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("tile"), "at", "part", "other", "doc_id", "group", "n_shingles", "registers")
    together = lambda df: df.repartition("tile").sortWithinPartitions("tile")

    def keep_likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _tiles(batches):
            used = np.zeros(len(tile), dtype=bool)
            for x, later in _likely_in_tile(tile, tile["group"].to_numpy(), percent):
                used[x] = used[later] = True
            if used.any():
                yield tile[used]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _tiles(batches):
            ids, group, sizes = tile["doc_id"].to_numpy(), tile["group"].to_numpy().copy(), tile["n_shingles"].to_numpy()
            codes = np.unique(np.concatenate(tile["shingles"].to_list()), return_inverse=True)[1]
            sets = np.split(codes, np.cumsum(sizes)[:-1])
            held = np.zeros(len(codes), dtype=bool)
            for x, later in _likely_in_tile(tile, group, percent):
                held[sets[x]] = True
                both = np.array([np.count_nonzero(held[sets[y]]) for y in later])
                held[sets[x]] = False
                found = later[both * 100 >= (sizes[x] + sizes[later] - both) * percent]
                if len(found):
                    group[np.isin(group, group[found])] = group[x]
                    yield pd.DataFrame({"a": ids[x], "b": ids[found]})

    likely = stored(together(tiled).mapInPandas(keep_likely, tiled.schema), "likely-members")
    sets = shingle_sets(having_ids(docs, stored(likely.select("doc_id").distinct(), "likely-documents")), width)
    return together(likely.join(sets, "doc_id")).mapInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by near-duplicates: (doc_id, n_shingles, component_id).

    ``docs`` has a unique, non-null doc_id and a text. Two documents are linked if the sets of
    their distinct ``width``-word shingles share at least ``percent`` per cent of their union. A
    shorter text counts as one shingle; one without words, or null, is linked with nothing.
    component_id is the smallest doc_id that can be reached by links.
    """
    docs = in_small_batches(docs).select("doc_id", "text")
    sketches = stored(sketch_documents(docs, width), "sketches")
    digest = ["digest_a", "digest_b", "n_shingles"]
    copies = stored(sketches.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first")), "distinct-sets")
    firsts = sketches.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = firsts.select("doc_id", F.posexplode("bands").alias("at", "band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("pivot")).where("n > 1")
    members = stored(members.join(crowded, "band"), "shared-bands")

    pairs = members.where("doc_id <> pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    pairs = tried = stored(pairs, "new-pairs")
    groups, links = None, None
    labelled = members.select("at", "band", "doc_id", F.col("doc_id").alias("group"))
    while True:
        found = stored(_confirmed(pairs, sketches, docs, width, percent), "links")
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        groups = connected_groups(links)
        # the buckets that still span several groups
        labelled = members.select("at", "band", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "at", "band", "doc_id", F.coalesce("group", "doc_id").alias("group")
        )
        parts = labelled.groupBy("band", "group").agg(F.count("*").alias("n"), F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("one"))
        pivots = parts.groupBy("band").agg(
            F.count("*").alias("parts"), F.min_by(F.struct("one", "group"), F.struct("n", F.xxhash64("one", "band"))).alias("pivot")
        ).where("parts > 1")
        ordered = labelled.join(pivots, "band").where("group <> pivot.group").select(
            F.least("doc_id", "pivot.one").alias("a"), F.greatest("doc_id", "pivot.one").alias("b")
        )
        pairs = stored(ordered.distinct().join(tried, ["a", "b"], "left_anti"), "new-pairs")
        tried = tried.unionByName(pairs)
    found = stored(_links_between_groups(labelled, sketches, docs, width, percent), "links")
    if not found.isEmpty():
        groups = connected_groups(found if links is None else links.unionByName(found))

    reps = sketches.select("doc_id", *digest).join(copies, digest, "left")
    if groups is None:
        group = F.coalesce("first", "doc_id")
    else:
        reps = reps.join(groups.withColumnRenamed("node", "first"), "first", "left")
        group = F.coalesce("group", "first", "doc_id")
    return reps.select("doc_id", "n_shingles", group.alias("component_id"))


def near_duplicates_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near-duplicates, by three-word shingles that agree to 85 per
    cent, and whether it is the one that is kept."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
