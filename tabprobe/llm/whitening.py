"""Whiten embeddings: project them on their principal components, each scaled to variance one.

Rows are indexed and, centred, dealt into the blocks of a distributed matrix. The product of its
transpose and itself is the scatter matrix, small enough to decompose on the driver. A second
product, with the whitening matrix, projects the rows.

Vectors are rounded to integers first. Counts, sums and deviations are therefore exact, and copies
of a vector, however many, count once in the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.llm.vector_sums import PARTIAL, matrix, partial_sums, total_sums
from tabprobe.session import stored

#: Steps per unit to which components are rounded down.
STEPS = 256
COMPONENTS = 4
#: Rows in a block, and blocks that one task multiplies.
BLOCK_ROWS = 1024
TASK_BLOCKS = 4
#: Eigenvalues below this share of the largest are rounding noise: the rows don't vary there.
NOISE = 1e-12

SCHEMA = "{id} {type}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def finite(vector: Column) -> Column:
    """True for a vector that isn't null or empty and whose components are all finite numbers."""
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def indexed(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``rows``, stored, with a column ``index`` that counts them from 0, and their number."""
    kept = stored(rows.withColumn("_at", F.monotonically_increasing_id()), name)
    part = F.shiftright("_at", 33)
    sizes = sorted(kept.groupBy(part.alias("_part")).count().collect())  # one row per task that wrote
    starts = np.cumsum([0, *[size for _, size in sizes]]).tolist()
    offsets = rows.sparkSession.createDataFrame([(p, start) for (p, _), start in zip(sizes, starts)], "_part long, _start long")
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return kept.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn("index", place).drop("_part", "_start", "_at"), starts[-1]


def blocks(rows: DataFrame, count: int, means: np.ndarray) -> BlockMatrix:
    """The vectors ``x`` of ``rows`` less ``means``, as blocks ordered by ``index``."""
    centred = F.zip_with("x", F.lit(means.tolist()), lambda x, mean: x - mean)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, count, len(means)).toBlockMatrix(BLOCK_ROWS, len(means))


def scatter(rows: BlockMatrix) -> np.ndarray:
    """The product of the transpose of ``rows`` and ``rows``.

    The result is a single block, which one task would compute from all rows. Scala's multiply
    takes a number of parts for the dimension that is summed over; Python's wrapper lacks that
    argument, so it is passed to the matrix behind it.
    """
    parts = ceil(rows.numRows() / BLOCK_ROWS / TASK_BLOCKS)
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's whitened coordinates on the first ``components`` principal components.

    Components are numbered from 1 by falling variance. Per vector and component:

    - n: number of distinct rounded vectors, over which the fit is made
    - deviation: n * n times the squared distance from the mean, in rounded steps; null if that exceeds a long
    - whitened: the coordinate, with mean 0 and variance 1 over the fit
    - explained: the component's share of the whole variance
    - identity_error: largest difference between the fit's whitened covariance and the identity

    Null and empty vectors and those with a null or non-finite component are left out, and so are
    all of another length than the most frequent one (of two equally frequent, the greater). Where
    vectors vary in fewer directions, there are fewer components; without any there are no rows.
    """
    spark = vectors.sparkSession
    schema = SCHEMA.format(id=f"`{id}`", type=vectors.schema[id].dataType.simpleString())
    x = F.transform(F.col(f"`{vector}`"), lambda c: F.floor(c.cast("double") * STEPS))
    usable = vectors.where(finite(F.col(f"`{vector}`"))).select(F.col(f"`{id}`").alias("id"), x.alias("x"))
    width = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("x") == width["width"])
    distinct, n = indexed(usable.select("x").distinct(), "distinct-vectors")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from partial_sums((np.zeros(len(b), dtype=np.int32), matrix(b["x"])) for b in batches if len(b))

    sums = total_sums(distinct.select("x").mapInArrow(add, PARTIAL))[0][1:]
    means = np.array([s / n for s in sums])
    fit = blocks(distinct, n, means)
    covariance = scatter(fit) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    values, directions = values[::-1], directions[:, ::-1]
    found = min(components, int((values > NOISE * max(values[0], 0)).sum()))
    if not found:
        return spark.createDataFrame([], schema)
    local = Matrices.dense(len(means), found, (directions[:, :found] / np.sqrt(values[:found])).ravel(order="F").tolist())
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), len(means), found)
    products = fit.multiply(whitening).blocks.map(lambda block: block[1].toArray()).map(lambda rows: rows.T @ rows)
    error = float(np.abs(products.treeReduce(np.add) / n - np.eye(found)).max())

    rows, count = indexed(usable, "rounded-vectors")
    coordinates = blocks(rows, count, means).multiply(whitening).blocks.flatMap(
        lambda block: [(block[0][0] * BLOCK_ROWS + i, row) for i, row in enumerate(block[1].toArray().tolist())]
    )
    projected = spark.createDataFrame(coordinates, "index long, coordinates array<double>", verifySchema=False)
    from_mean = F.zip_with("x", F.lit(sums), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s))
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.element_at(F.lit((values[:found] / values.sum()).tolist()), F.col("component"))
    return (
        rows.select("index", "id", deviation.alias("deviation")).join(projected, "index")
        .select("id", "deviation", F.posexplode("coordinates").alias("at", "whitened")).withColumn("component", F.col("at") + 1)
        .select(
            F.col("id").alias(id), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            explained.alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings on their first four components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
