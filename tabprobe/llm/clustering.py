"""Cluster vectors around centroids, each found by a tournament of sign tests.

Between two centroids runs a bisecting plane, and a vector is nearer to the one on whose side it
lies. For integer vectors the plane's normal and threshold are integers too, so the test is exact.
A vector's nearest centroid is the one left after testing the leader against each next centroid; a
vector on the plane stays with the smaller number. Only the winner's distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.llm.vector_sums import PARTIAL, matrix, partial_sums, total_sums
from tabprobe.session import stored

CLUSTERS = 16
ROUNDS = 3
WIDTH = 64
#: Steps per unit to which components are rounded down.
STEPS = 64
#: Largest rounded component for which no test and no distance can exceed 64 bits.
LARGEST = 1 << 26

SCHEMA = "{id} {type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


class Bisectors:
    """The planes between every two of some centroids."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, dtype=np.int64)
        squares = np.square(self.centroids).sum(axis=1)
        # [i, j]: beyond the threshold along the normal, j is nearer than i
        self.normals = 2 * (self.centroids[None, :] - self.centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the centroid nearest to each vector; of equally near ones the smallest."""
        leader = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[leader, rival])
            leader[side > self.thresholds[leader, rival]] = rival
        return leader

    def distances(self, vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """The squared distance of each vector to its cluster's centroid."""
        return np.square(vectors - self.centroids[clusters]).sum(axis=1)


def usable(vector: Column, width: int) -> Column:
    """True for a vector of ``width`` finite components that are small enough for exact tests."""
    near = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < LARGEST / STEPS)
    return F.coalesce((F.size(vector) == width) & F.forall(vector, near), F.lit(False))


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Each vector's cluster after ``rounds`` of moving the centroids to the means of their vectors.

    Components are first rounded down to 1/64. The first centroids are the vectors whose ids have
    the smallest hashes; there are fewer if there are fewer vectors. Means are rounded down, and a
    centroid without vectors stays. Per vector: its cluster, the squared distance to the centroid,
    the sum of these over the cluster and over all, and the hash of the centroid's components.

    Left out are vectors that are null, of another length than ``width``, with a null or non-finite
    component, or with one of 2**20 or more, whose distances would exceed 64 bits.
    """
    spark = vectors.sparkSession
    x = F.transform(F.col(f"`{vector}`"), lambda c: F.floor(c.cast("double") * STEPS))
    rows = stored(vectors.where(usable(F.col(f"`{vector}`"), width)).select(F.col(f"`{id}`").alias("id"), x.alias("x")), "rounded-vectors")
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    centroids = [list(row["x"]) for row in rows.orderBy(order, "x").limit(clusters).collect()]
    if not centroids:
        return spark.createDataFrame([], SCHEMA.format(id=f"`{id}`", type=vectors.schema[id].dataType.simpleString()))

    def moved(planes: Bisectors) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = (matrix(batch["x"]) for batch in batches if len(batch))
            yield from partial_sums((planes.nearest(x), x) for x in found)

        return rows.select("x").mapInArrow(add, PARTIAL)

    for _ in range(rounds):
        for cluster, (count, *sums) in total_sums(moved(Bisectors(centroids))).items():
            centroids[cluster] = [total // count for total in sums]

    planes = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch["x"])
                nearest = planes.nearest(x)
                columns = [batch["id"], pa.array(nearest, pa.int32()), pa.array(planes.distances(x, nearest))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    assigned = stored(rows.mapInArrow(assign, f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance long"), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    digest = lambda cluster: sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()
    found = spark.createDataFrame(
        [(cluster, own, total, digest(cluster)) for cluster, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(found), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def clusters_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every stored embedding."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
