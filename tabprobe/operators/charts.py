"""Statistics behind the charts: histograms, density curves, value counts, box plots,
outcome rates by category, scatter points and correlation heatmaps.

A chart's picture is drawn elsewhere; these operators compute its numbers on the cluster
and return them as small long-form tables. Unbounded results (value counts of a
high-cardinality column, fliers, scatter points) stay DataFrames and are never collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprobe.functions.nulls import quote
from tabprobe.operators.profile import (
    _maybe_broadcast,
    correlation_matrix,
    long_numeric,
    moments,
    ranked_value_counts,
    value_table,
)
from tabprobe.operators.quantiles import join_on, quantiles

SQRT_2PI = math.sqrt(2.0 * math.pi)


def _c(name: str) -> Column:
    return F.col(quote(name))


def _span(mom: DataFrame) -> DataFrame:
    """Histogram range per column: [min, max], or v +- 0.5 for a constant v."""
    const = F.col("min") == F.col("max")
    return mom.where(F.col("n") > 0).select(
        *[c for c in mom.columns if c not in ("min", "max")],
        F.when(const, F.col("min") - 0.5).otherwise(F.col("min")).alias("lo"),
        F.when(const, F.col("max") + 0.5).otherwise(F.col("max")).alias("hi"),
    )


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin of x in [lo, hi]: bin i holds lo + i*w <= x < lo + (i+1)*w, and
    the last bin also holds hi. The first estimate is corrected against the edges as
    computed in double precision, so values on an edge land where the edges say."""
    w = (hi - lo) / bins
    b0 = F.least(F.floor((x - lo) / (hi - lo) * bins), F.lit(bins - 1)).cast("int")
    b0 = F.greatest(b0, F.lit(0))
    b1 = F.when(x < lo + b0 * w, b0 - 1).otherwise(b0)
    b2 = F.when((b1 < bins - 1) & (x >= lo + (b1 + 1) * w), b1 + 1).otherwise(b1)
    return F.greatest(F.least(b2, F.lit(bins - 1)), F.lit(0))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30, by: Sequence[str] = ()) -> DataFrame:
    """by..., column_name, bin, lo, hi, n: equal-width bin counts, empty bins included."""
    keys = list(by) + ["column_name"]
    span = _span(moments(df, columns, by)).select(*keys, "lo", "hi")
    long = long_numeric(df, columns, by)
    counts = (
        join_on(long, _maybe_broadcast(span, keys), keys)
        .select(*keys, bin_index(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = (F.col("hi") - F.col("lo")) / bins
    grid = span.select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
        "lo",
        "hi",
        w.alias("_w"),
    ).select(
        *keys,
        "bin",
        (F.col("lo") + F.col("bin") * F.col("_w")).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("_w"))
        .alias("hi"),
    )
    return join_on(grid, counts, keys + ["bin"], "left").select(
        *keys, "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def _density_params(df: DataFrame, columns: Sequence[str], points: int, bins: int) -> DataFrame:
    mom = moments(df, columns)
    h = F.col("std") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    return mom.where((F.col("n") >= 2) & (F.col("max") > F.col("min")) & (F.col("std") > 0)).select(
        "column_name",
        "n",
        "min",
        "max",
        h.alias("h"),
        ((F.col("max") - F.col("min")) / bins).alias("bw"),
    )


def _curve(weights: DataFrame, params: DataFrame, points: int, keys: Sequence[str] = ("column_name",)) -> DataFrame:
    """Sum weighted Gaussian kernels at ``points`` evenly spaced x per column.

    ``weights`` has the keys, t (kernel centre) and wt (its weight). Each row is
    expanded to the grid inside the partial aggregation, so the expansion is never
    shuffled: only per-task sums of at most points rows per column are.
    """
    x = F.col("min") + F.col("i") * (F.col("max") - F.col("min")) / (points - 1)
    u = (x - F.col("t")) / F.col("h")
    sums = (
        join_on(weights, _maybe_broadcast(params, keys), keys)
        .select(*keys, "wt", "t", "h", "min", "max",
                F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
        .groupBy(*keys, "i")
        .agg(F.sum(F.col("wt") * F.exp(-0.5 * u * u)).alias("_s"))
    )
    out = join_on(sums, _maybe_broadcast(params, keys), keys)
    density = F.col("_s") / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))
    return out.select(
        *keys,
        F.col("i").cast("int").alias("i"),
        x.alias("x"),
        density.alias("density"),
        (density * F.col("n") * F.col("bw")).alias("scaled_count"),
    )


def density_curve(df: DataFrame, columns: Sequence[str], points: int = 200, bins: int = 30) -> DataFrame:
    """column_name, i, x, density, scaled_count: exact Gaussian kernel density.

    Scott's bandwidth h = s * n^(-1/5), ``points`` evenly spaced x from min to max, scaled
    to counts by n times the histogram bin width. Work is distinct values x points.
    """
    params = _density_params(df, columns, points, bins)
    weights = (
        long_numeric(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("double").alias("wt"))
        .withColumnRenamed("value", "t")
    )
    return _curve(weights, params, points)


def density_curve_binned(
    df: DataFrame, columns: Sequence[str], points: int = 200, bins: int = 30, grid_per_bandwidth: int = 100
) -> DataFrame:
    """Like :func:`density_curve`, from values pre-binned on a fine grid.

    Each value's weight is split linearly between its two neighbouring grid nodes (spacing
    h / grid_per_bandwidth). The kernel's second derivative bounds the error of each term
    by 1 / (8 * grid_per_bandwidth^2) of the kernel's peak, so the curve stays within a
    small fraction of a percent of its peak, while the work no longer grows with the number
    of distinct values: nodes number about grid_per_bandwidth * range / h.
    """
    return _binned_curve(long_numeric(df, columns), _density_params(df, columns, points, bins), points, grid_per_bandwidth)


def density_of_groups(
    long: DataFrame, keys: Sequence[str], points: int = 200, bins: int = 30, grid_per_bandwidth: int = 100
) -> DataFrame:
    """The curves of :func:`density_curve_binned` for each group of ``long`` (keys, value).

    A group with fewer than two values, or with equal ones, has no curve.
    """
    spread = long.groupBy(*keys).agg(F.count("value").alias("n"), F.stddev("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    h = F.col("std") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    params = spread.where((F.col("max") > F.col("min")) & (F.col("std") > 0)).select(
        *keys, "n", "min", "max", h.alias("h"), ((F.col("max") - F.col("min")) / bins).alias("bw")
    )
    return _binned_curve(long.where("value is not null"), params, points, grid_per_bandwidth, keys)


def _binned_curve(
    long: DataFrame, params: DataFrame, points: int, grid_per_bandwidth: int, keys: Sequence[str] = ("column_name",)
) -> DataFrame:
    start = _maybe_broadcast(params.select(*keys, "min", "h"), keys)
    pos = (F.col("value") - F.col("min")) / (F.col("h") / grid_per_bandwidth)
    j = F.floor(pos)
    halves = F.array(F.struct(j.alias("j"), (1 - (pos - j)).alias("wt")), F.struct((j + 1).alias("j"), (pos - j).alias("wt")))
    nodes = join_on(long, start, keys).select(*keys, F.inline(halves)).groupBy(*keys, "j").agg(F.sum("wt").alias("wt"))
    weights = join_on(nodes, start, keys).select(*keys, (F.col("min") + F.col("j") * F.col("h") / grid_per_bandwidth).alias("t"), "wt")
    return _curve(weights, params, points, keys)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value, n, rank: category frequencies, most frequent first, nulls dropped.

    Ranks are per column, ties broken by value; a column's categories are ranked in one
    task, which suits categorical attributes (their distinct values are few).
    """
    return ranked_value_counts(value_table(df, columns)).select(
        "column_name", "value", "n", F.col("rank").cast("int").alias("rank")
    )


def box_stats(df: DataFrame, columns: Sequence[str], target: str, k: float = 1.5, exact: bool = True) -> DataFrame:
    """column_name, target_value, n, q1, median, q3, whisker_lo, whisker_hi per class.

    Classes are the distinct non-null target values as stored. Whiskers end at the
    furthest observed values within k * IQR of the box, never inside the box.
    """
    rows = df.where(_c(target).isNotNull()).withColumn("target_value", _c(target))
    long = long_numeric(rows, columns, ["target_value"])
    keys = ["target_value", "column_name"]
    qs = quantiles(long, keys, (0.25, 0.5, 0.75), exact=exact).select(
        *keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(*keys, (F.col("q1") - k * iqr).alias("_lo"), (F.col("q3") + k * iqr).alias("_hi"))
    v = F.col("value")
    reach = (
        join_on(long, fences, keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("_wlo"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("_whi"),
        )
    )
    return join_on(qs, reach, keys, "left").select(
        "column_name",
        "target_value",
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("_wlo"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("_whi"), F.col("q3")).alias("whisker_hi"),
    )


def box_fliers(df: DataFrame, column: str, target: str, keep: Sequence[str], exact: bool = True) -> DataFrame:
    """keep..., target, column: rows beyond their own class's whiskers."""
    stats = box_stats(df, [column], target, exact=exact).select(
        F.col("target_value"), "whisker_lo", "whisker_hi"
    )
    x = _c(column)
    rows = df.where(_c(target).isNotNull() & x.isNotNull()).select(
        *[_c(k) for k in keep], _c(target), x, _c(target).alias("target_value")
    )
    return (
        join_on(rows, stats, ["target_value"])
        .where((x < F.col("whisker_lo")) | (x > F.col("whisker_hi")))
        .select(*[_c(k) for k in keep], _c(target), x)
    )


def target_rate_by_category(df: DataFrame, columns: Sequence[str], target_num: Column) -> DataFrame:
    """column_name, value (as text), n, rate: mean of the encoded target per category.

    n counts the rows of the value with a non-null target; rate is null when n = 0.
    """
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("value")) for c in columns]
    )
    return (
        df.select(target_num.cast("double").alias("_y"), F.inline(cells))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("_y").alias("n"), F.avg("_y").alias("rate"))
    )


def scatter_points(df: DataFrame, x: str, y: str, keep: Sequence[str] = ()) -> DataFrame:
    """keep..., x, y: every row where both are present, as doubles. No cap."""
    return df.where(_c(x).isNotNull() & _c(y).isNotNull()).select(
        *[_c(k) for k in keep], _c(x).cast("double").alias("x"), _c(y).cast("double").alias("y")
    )


def sampled_scatter_points(
    df: DataFrame, x: str, y: str, key: str, max_points: int = 5000, keep: Sequence[str] = (), tiebreak: Sequence[str] = ()
) -> DataFrame:
    """A repeatable capped sample of the scatter points.

    Candidates are ordered by the MD5 digest of the key's text (a hash order that does not
    depend on partitioning), then by ``tiebreak``, x and y; the first ``max_points`` are
    kept. Spark plans this as a per-partition top-k followed by one small merge.
    """
    pts = df.where(_c(x).isNotNull() & _c(y).isNotNull()).select(
        *[_c(k) for k in keep],
        F.md5(_c(key).cast("string")).alias("_h"),
        *[_c(t).alias(f"_t{i}") for i, t in enumerate(tiebreak)],
        _c(x).cast("double").alias("x"),
        _c(y).cast("double").alias("y"),
    )
    order = ["_h"] + [f"_t{i}" for i in range(len(tiebreak))] + ["x", "y"]
    return pts.orderBy(*order).limit(max_points).select(*[_c(k) for k in keep], "x", "y")


def target_correlation_matrix(
    df: DataFrame, features: Sequence[str], target: str, target_num: Column | None = None
) -> DataFrame:
    """x, y, r among the features and the encoded target (named as the target)."""
    tcol = target_num if target_num is not None else _c(target)
    sel = df.select(*[_c(f).cast("double").alias(f"_f{i}") for i, f in enumerate(features)],
                    tcol.cast("double").alias("_t"))
    cols = [f"_f{i}" for i in range(len(features))] + ["_t"]
    return correlation_matrix(sel, cols, list(features) + [target])
