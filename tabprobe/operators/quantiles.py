"""Exact and approximate quantiles of many columns and groups at once.

Input is long-form: key columns plus one ``value`` column of non-null doubles. Quantiles
interpolate linearly at position p * (n - 1) of the sorted values, the usual definition of
pandas and NumPy.

Groups of up to a million values are sorted, each in one task. Exact quantiles never hold a
larger group in one buffer. Spark's ``percentile`` keeps every
distinct value of a group in one task, which does not survive a high-cardinality column at
scale. Instead, two passes over the input leave little to sort:

1. the first computes a narrow bracket around every wanted rank from a ``percentile_approx``
   sketch (mergeable, partially aggregated on the executors);
2. the second counts each distinct value inside the brackets, about 6 / accuracy of the group
   per quantile, and only the number of values between them.

What is left is cut into equal parts of each bracket. Their counts say which part holds a wanted
rank, and only that part's values are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprobe.session import stored

DEFAULT_ACCURACY = 20000
#: Equal parts into which a bracket is cut; values outside all brackets count as one part more.
PARTS = 1024
#: Groups of up to this many values are sorted whole.
SORTED_WHOLE = 1_000_000


def _maybe_broadcast(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Per-column results have one row per input column: their size is bounded by the schema.
    # Anything keyed by data values is left to adaptive execution, which broadcasts it only
    # when its measured size is under the threshold.
    return F.broadcast(df) if list(keys) == ["column_name"] else df


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality, so a null group key matches itself.

    Spark plans ``<=>`` as an ordinary hash or sort-merge key. The right side's key
    columns are dropped.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_on needs at least one key")
    renamed = right.select(
        *[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("right", "right_outer"):
        for k in keys:
            out = out.withColumn(k, F.col(f"_rk_{k}"))
    return out.drop(*[f"_rk_{k}" for k in keys])


def approx_quantiles(
    long_df: DataFrame, keys: Sequence[str], probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """keys, n and ``q`` (array aligned with ``probs``) from a ``percentile_approx`` sketch.

    The rank error of each reported value is at most n / accuracy.
    """
    v = F.col("value")
    return long_df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, list(probs), accuracy).alias("q"),
    )


def _brackets(long_df: DataFrame, keys: Sequence[str], probs: Sequence[float], margin: float, accuracy: int) -> DataFrame:
    """keys, ``lo`` and ``hi``: arrays with the values near the ranks ``margin`` around each of ``probs``."""
    around = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    sketch = long_df.groupBy(*keys).agg(F.percentile_approx("value", around, accuracy).alias("b"))
    return sketch.select(*keys, F.slice("b", 1, len(probs)).alias("lo"), F.slice("b", len(probs) + 1, len(probs)).alias("hi"))


def _counted_values(long_df: DataFrame, brackets: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """keys, ``at``, ``part``, ``value`` and its count ``c``, which sort like the values themselves.

    ``at`` is the number of brackets begun. Values outside all brackets are counted together,
    as the last part and with a null value.
    """
    v = F.col("value")
    begun = sum((v >= F.col("lo")[k]).cast("int") for k in range(width))
    ended = sum((v > F.col("hi")[k]).cast("int") for k in range(width))
    placed = join_on(long_df, brackets, keys).select(*keys, "value", "lo", "hi", begun.alias("at"), (begun > ended).alias("inside"))
    lo, hi = F.get("lo", F.col("at") - 1), F.get("hi", F.col("at") - 1)
    share = F.nanvl((v - lo) / F.nullif(hi - lo, F.lit(0.0)), F.lit(0.0))  # NaN where a bracket has no finite width
    part = F.least(F.coalesce(F.floor(share * PARTS), F.lit(0)), F.lit(PARTS - 1)).cast("int")
    return placed.select(
        *keys, "at", F.when(F.col("inside"), part).otherwise(PARTS).alias("part"), F.when(F.col("inside"), v).alias("value")
    ).groupBy(*keys, "at", "part", "value").agg(F.count(F.lit(1)).alias("c"))


def _ranks_within(ranks: Column) -> Column:
    """Those of ``ranks`` that the row's ``c`` values after the first ``before`` hold."""
    return F.filter(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("c")))


def _values_in_sorted_groups(long_df: DataFrame, keys: Sequence[str], wanted: Column) -> DataFrame:
    """keys, n, value, rank for each of the ``wanted`` ranks, from sorting every group."""
    group = Window.partitionBy(*keys).orderBy("value")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = long_df.select(*keys, "value", (F.row_number().over(group) - 1).cast("long").alias("rank"), F.count(F.lit(1)).over(whole).alias("n"))
    return ranked.where(F.array_contains(wanted, F.col("rank"))).select(*keys, "n", "value", "rank")


def _values_in_brackets(long_df: DataFrame, keys: Sequence[str], probs: Sequence[float], wanted: Column, accuracy: int) -> DataFrame:
    """The same for large groups, of which only the values near the wanted ranks are sorted.

    Both passes run at once; their results are stored. Should a rank ever lie outside its
    bracket, the passes are repeated with wider ones.
    """
    margin = 3.0 / accuracy
    while True:
        # stored, so that the planner knows the brackets' true size when it chooses the join
        brackets = stored(_brackets(long_df, keys, probs, margin, accuracy), "quantile-brackets")
        counted = stored(_counted_values(long_df, brackets, keys, len(probs)), "quantile-values")
        group = Window.partitionBy(*keys)
        parts = (
            counted.groupBy(*keys, "at", "part").agg(F.sum("c").alias("c"))
            .withColumn("n", F.sum("c").over(group))
            .withColumn("before", F.sum("c").over(group.orderBy("at", "part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("c"))
            .withColumn("ranks", _ranks_within(wanted))
            .where(F.size("ranks") > 0)
        )
        if margin >= 1 or parts.where(F.col("part") == PARTS).isEmpty():
            break
        margin *= 30
    place = [*keys, "at", "part"]
    values = join_on(counted, parts.select(*place, "n", "ranks", F.col("before").alias("first")), place)
    upto = F.sum("c").over(Window.partitionBy(*place).orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    return values.withColumn("before", F.col("first") + upto - F.col("c")).select(
        *keys, "n", "value", F.explode(_ranks_within(F.col("ranks"))).alias("rank")
    )


def exact_quantiles(
    long_df: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    sorted_whole: int = SORTED_WHOLE,
) -> DataFrame:
    """keys, n and ``q`` (array aligned with ``probs``), exact, with linear interpolation.

    Groups of up to ``sorted_whole`` values are sorted, for which each value is shuffled once. A
    sketch per group would take more than that where groups are many and small.
    """
    keys = list(keys)
    ordered = sorted({float(p) for p in probs})
    position = {p: F.lit(p) * (F.col("n") - 1) for p in ordered}
    wanted = F.array_distinct(F.array(*[end(x).cast("long") for x in position.values() for end in (F.floor, F.ceil)]))
    large = stored(long_df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > sorted_whole).select(*keys), "quantile-groups")
    if large.isEmpty():
        found = _values_in_sorted_groups(long_df, keys, wanted)
    else:
        small = _values_in_sorted_groups(join_on(long_df, large, keys, "left_anti"), keys, wanted)
        found = small.unionByName(_values_in_brackets(join_on(long_df, large, keys, "left_semi"), keys, ordered, wanted, accuracy))
    at_rank = found.groupBy(*keys, "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at_rank"))

    def interpolated(x: Column) -> Column:
        low, high = (F.col("at_rank")[end(x).cast("long")] for end in (F.floor, F.ceil))
        return low + (high - low) * (x - F.floor(x))

    return at_rank.select(*keys, "n", F.array(*[interpolated(position[float(p)]) for p in probs]).alias("q"))


def quantiles(
    long_df: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    exact: bool = True,
    accuracy: int | None = None,
) -> DataFrame:
    """Dispatch to :func:`exact_quantiles` or :func:`approx_quantiles`."""
    if exact:
        return exact_quantiles(long_df, keys, probs, accuracy or DEFAULT_ACCURACY)
    return approx_quantiles(long_df, keys, probs, accuracy or 10000)
