"""Exact sums of integer vectors per group, added up in each task before anything is shuffled."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTIAL = "part int, sums array<long>"


def matrix(vectors: pa.Array) -> np.ndarray:
    """The rows of a column of equally long vectors without nulls."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def partial_sums(groups: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Per group number, the number of its vectors and their sums, over all (numbers, vectors) given."""
    totals: dict[int, np.ndarray] = {}
    for numbers, vectors in groups:
        for number in np.unique(numbers).tolist():
            own = vectors[numbers == number]
            totals[number] = totals.get(number, 0) + np.concatenate([[len(own)], own.sum(axis=0)])
    yield pa.RecordBatch.from_arrays(
        [pa.array(totals, pa.int32()), pa.array(map(np.ndarray.tolist, totals.values()), pa.list_(pa.int64()))], ["part", "sums"]
    )


def total_sums(partials: DataFrame) -> dict[int, list[int]]:
    """The sums of ``partials`` (part, sums) by part. One entry per group and dimension reaches the driver."""
    each = partials.select("part", F.posexplode("sums").alias("at", "value"))
    sums: dict[int, list[int]] = {}
    for row in each.groupBy("part", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).orderBy("part", "at").collect():
        sums.setdefault(row["part"], []).append(int(row["value"]))
    return sums
