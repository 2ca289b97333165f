"""Nearest neighbours of vectors with forests of sorted hash prefixes.

Each tree hashes a vector to a long string of bits, one per random hyperplane, and keeps the
strings sorted. A query descends every tree to its longest matching prefix and then ascends all
trees in step, one bit at a time, until the vectors that share the current prefix with it in
some tree are enough. Only those are measured exactly.

The vectors lie in many such forests, one for each run of rows that a task reads, and every
query asks all of them; the nearest of what they return are the answer. Queries are sent out in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table

TREES = 64
BITS = 24
#: Vectors in one forest, and queries sent out at once.
FOREST_ROWS = 1 << 14
QUERY_BLOCK = 1 << 14
#: Ascending stops once so many vectors, or this share of the forest, are candidates. The share
#: is high because it also has to serve vectors without any clusters, where a near neighbour is
#: hardly nearer than the rest; recall is then about 0.95.
LEAST_CANDIDATES = 256
CANDIDATE_SHARE = 0.5


class HashForest:
    """Sorted hash strings of some vectors, one array per tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 11):
        self.ids, self.vectors = ids, vectors
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * BITS)).astype(np.float32)
        self.centre = vectors.mean(axis=0)
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=0)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int32)
        sides = ((vectors - self.centre).astype(np.float32) @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return sides @ weights

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, the rows to measure."""
        wanted = min(len(self.ids), max(LEAST_CANDIDATES, int(CANDIDATE_SHARE * len(self.ids))))
        strings = self._strings(queries)
        seen = np.zeros(len(self.ids), dtype=bool)
        # ranges[level][tree, query]: the rows that agree with the query in all but `level` last bits
        ranges = []
        for level in range(BITS + 1):
            low = (strings >> level) << level
            ranges.append(np.stack([
                [np.searchsorted(self.strings[:, t], low[:, t]), np.searchsorted(self.strings[:, t], low[:, t] + (1 << level))]
                for t in range(TREES)
            ]))
        totals = np.stack([(r[:, 1] - r[:, 0]).sum(axis=0) for r in ranges])
        for q in range(len(queries)):
            # below this level even disjoint ranges hold too few rows
            for level in range(int(np.searchsorted(totals[:, q], wanted)), BITS + 1):
                seen[:] = False
                for t, (low, high) in enumerate(ranges[level][:, :, q]):
                    seen[self.order[low:high, t]] = True
                if np.count_nonzero(seen) >= wanted:
                    break
            yield np.flatnonzero(seen)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        """Each query's ``k`` nearest candidates other than itself, ties to the smaller id."""
        found = []
        for query_id, query, rows in zip(query_ids, queries, self.candidates(queries)):
            rows = rows[self.ids[rows] != query_id]
            score = np.sqrt(np.square(self.vectors[rows] - query).sum(axis=1))
            if len(rows) > k:
                near = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1])
                rows, score = rows[near], score[near]
            best = np.lexsort((self.ids[rows], score))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": self.ids[rows[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vector):
    """True for a vector that has a direction: not null, not empty, all finite and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in rows])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors found nearest to each query: (query_id, rank, vec_id, score).

    Both tables have a unique vec_id and an embedding. score is the Euclidean distance, ranks
    begin at 1 with the nearest, and equal distances rank by vec_id. A query isn't its own
    neighbour. Vectors that are null, all zero or hold a null or non-finite component take no
    part; vectors of different lengths don't meet. Of equal vectors only the k + 1 smallest ids
    can be in an answer, so the others are left out of the forests.
    """
    spark = vectors.sparkSession
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    rows = (
        vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
        .withColumn("_copy", F.row_number().over(equal)).where(F.col("_copy") <= k + 1).drop("_copy")
    )
    schema = "query_id long, vec_id long, score double"
    found = spark.createDataFrame([], schema)

    def add(block: list) -> None:
        nonlocal found
        by_size: dict[int, list] = {}
        for row in block:
            by_size.setdefault(len(row["embedding"]), []).append(row)
        sent = spark.sparkContext.broadcast({
            size: (np.array([r["vec_id"] for r in part]), np.array([r["embedding"] for r in part], dtype=np.float64))
            for size, part in by_size.items()
        })

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held: dict[int, list[pd.DataFrame]] = {}

            def ask(size: int) -> pd.DataFrame:
                part = pd.concat(held.pop(size))
                return HashForest(part["vec_id"].to_numpy(), _matrix(part["embedding"])).nearest(*sent.value[size], k)

            for batch in batches:
                for size, part in batch.groupby(batch["embedding"].map(len)):
                    if size in sent.value:
                        for start in range(0, len(part), FOREST_ROWS):
                            held.setdefault(size, []).append(part.iloc[start : start + FOREST_ROWS])
                            if sum(map(len, held[size])) >= FOREST_ROWS:
                                yield ask(size)
            for size in list(held):
                yield ask(size)

        found = found.unionByName(rows.mapInPandas(search, schema))

    block: list = []
    for row in queries.select("vec_id", "embedding").where(usable(F.col("embedding"))).toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            add(block)
            block = []
    if block:
        add(block)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_sampled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
