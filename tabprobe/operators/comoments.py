"""Correlations of all pairs of many columns at once, each pair over its own complete rows.

Each task multiplies matrices of its rows' values, so a table may have hundreds of columns. The
values are centred on their columns' means first. Where a column's values in a pair's rows vary
little and lie far from that mean, such sums are inaccurate; those pairs are computed again,
centred on their own means.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How far from the centre, squared and in variances, values may lie before half of the digits are lost.
FAR = 1e6

SUMS = "i int, j int, n double, sx double, sxx double, sy double, syy double, sxy double"
OWN_SUMS = f"{SUMS}, low_x double, high_x double, low_y double, high_y double"


def _values(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's rows; a missing value is NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1).astype(float)


def _rows(schema: str, columns: list) -> pa.RecordBatch:
    fields = [field.strip().split(" ") for field in schema.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if kind == "int" else pa.float64()) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _moments(n, sx, sxx, sy, syy, sxy):
    """Centred sums of squares and products from sums of values near their mean."""
    return sxx - sx * sx / n, syy - sy * sy / n, sxy - sx * sy / n


def correlations(values: DataFrame) -> np.ndarray:
    """The matrix of Pearson correlations between the columns of ``values``, all doubles.

    NaN stands for a pair with fewer than two complete rows, or where one side is constant over
    them or not finite.
    """
    width = len(values.columns)
    quoted = [f"`{c.replace('`', '``')}`" for c in values.columns]
    means = values.agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in quoted]).first()
    centre = np.array([m if np.isfinite(m) else 0.0 for m in means])
    upper = np.triu_indices(width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, width, width))
        for batch in batches:
            near = _values(batch) - centre
            held = ~np.isnan(near)
            near, held = np.where(held, near, 0.0), held.astype(float)
            total += [held.T @ held, near.T @ held, (near * near).T @ held, near.T @ near]
        n, s, squares, products = total
        yield _rows(SUMS, [*upper, n[upper], s[upper], squares[upper], s.T[upper], squares.T[upper], products[upper]])

    def summed(rows: DataFrame, *more) -> dict[str, np.ndarray]:
        names = ["n", "sx", "sxx", "sy", "syy", "sxy"]
        found = rows.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in names], *more).toPandas()
        return {c: found[c].to_numpy() for c in found.columns}

    result = np.full((width, width), np.nan)
    with np.errstate(all="ignore"):
        found = summed(values.mapInArrow(add, SUMS))
        i, j, n, sx, sxx, sy, syy, sxy = found.values()
        xx, yy, xy = _moments(n, sx, sxx, sy, syy, sxy)
        result[i, j] = xy / np.sqrt(xx * yy)
        safe = (sx * sx / n < FAR * xx) & (sy * sy / n < FAR * yy)
        result[i[~safe], j[~safe]] = np.nan
        again = np.flatnonzero(~safe & (n >= 2))
        pairs = list(zip(i[again].tolist(), j[again].tolist(), (centre[i] + sx / n)[again], (centre[j] + sy / n)[again]))
    if pairs:

        def add_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _values(batch)
                out = []
                for i, j, mean_x, mean_y in pairs:
                    both = ~np.isnan(rows[:, i]) & ~np.isnan(rows[:, j])
                    x, y = rows[both, i], rows[both, j]
                    if len(x):
                        dx, dy = x - mean_x, y - mean_y
                        out.append((i, j, len(x), dx.sum(), dx @ dx, dy.sum(), dy @ dy, dx @ dy, x.min(), x.max(), y.min(), y.max()))
                if out:
                    yield _rows(OWN_SUMS, list(zip(*out)))

        extremes = [F.min(c).alias(c) for c in ("low_x", "low_y")] + [F.max(c).alias(c) for c in ("high_x", "high_y")]
        found = summed(values.mapInArrow(add_own, OWN_SUMS), *extremes)
        with np.errstate(all="ignore"):
            xx, yy, xy = _moments(*[found[c] for c in ("n", "sx", "sxx", "sy", "syy", "sxy")])
            varies = (found["low_x"] < found["high_x"]) & (found["low_y"] < found["high_y"])
            result[found["i"], found["j"]] = np.where(varies, xy / np.sqrt(xx * yy), np.nan)
    diagonal = np.diag(result)
    result = np.where(np.isnan(result), result.T, result).clip(-1, 1)
    np.fill_diagonal(result, np.where(np.isfinite(diagonal), 1.0, np.nan))
    return result
