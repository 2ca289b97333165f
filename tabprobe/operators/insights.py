"""Target analysis: which columns may explain an outcome, how strongly, and where the
outcome rate is high or low.

The analysis plan of the service asks for the most telling features, the conversion rate
of segments and thresholds, and the data-quality issues. These operators compute them from
the rows, so every figure quoted in an analysis comes from the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprobe.functions.nulls import quote
from tabprobe.operators.profile import _cell_counts, long_numeric, value_table
from tabprobe.operators.quantiles import quantiles


def _c(name: str) -> Column:
    return F.col(quote(name))


def screen_features(df: DataFrame, target: str, max_missing_pct: float = 70.0) -> DataFrame:
    """column_name, eligible, reason: reject columns unfit to explain ``target``.

    The first rule that applies gives the reason: the target itself; over
    ``max_missing_pct`` percent missing; a timestamp; at most one distinct value; an
    identifier (a bigint or string column whose distinct values are at least 95% of its
    non-missing cells); low variance (one value fills at least 99% of the non-missing
    cells); a string column with over 50 distinct values. One pass counts cells, one pass
    builds the shared table of distinct values.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = _cell_counts(df).select("column_name", "dtype", "non_null_count", "total_rows")
    per = value_table(df).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_u"), F.max("n").alias("_top")
    )
    meta = df.sparkSession.createDataFrame(
        [
            (
                c,
                isinstance(types[c], (T.TimestampType, T.TimestampNTZType, T.DateType)),
                isinstance(types[c], (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.StringType)),
                isinstance(types[c], T.StringType),
            )
            for c in df.columns
        ],
        "column_name string, _ts boolean, _idtype boolean, _str boolean",
    )
    t = counts.join(F.broadcast(per), "column_name", "left").join(F.broadcast(meta), "column_name")
    u = F.coalesce(F.col("_u"), F.lit(0))
    nn = F.col("non_null_count")
    missing_pct = (F.col("total_rows") - nn) * 100.0 / F.col("total_rows")
    reason = (
        F.when(F.col("column_name") == F.lit(target), F.lit("target"))
        .when(missing_pct > max_missing_pct, F.lit("missing"))
        .when(F.col("_ts"), F.lit("timestamp"))
        .when(u <= 1, F.lit("constant"))
        .when(F.col("_idtype") & (u >= 0.95 * nn), F.lit("identifier"))
        .when(F.col("_top") >= 0.99 * nn, F.lit("low_variance"))
        .when(F.col("_str") & (u > 50), F.lit("high_cardinality"))
    )
    return t.select("column_name", reason.isNull().alias("eligible"), reason.alias("reason"))


def association_scores(df: DataFrame, target_num: Column, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """column_name, role, score: share of the target's variance each column explains.

    Numeric columns score r squared (Pearson, pairwise-complete rows). Categorical columns
    score eta squared: between-category sum of squares over total sum of squares, over the
    rows where both are present. Undefined scores are null.
    """
    y = target_num.cast("double")
    base = df.select(
        y.alias("_y"),
        *[_c(c).cast("double").alias(f"_n{i}") for i, c in enumerate(numeric)],
        *[_c(c).cast("string").alias(f"_s{i}") for i, c in enumerate(categorical)],
    )
    parts = []
    if numeric:
        aggs = []
        for i in range(len(numeric)):
            x = F.col(f"_n{i}")
            aggs += [
                F.regr_count(F.col("_y"), x).alias(f"c{i}"),
                F.regr_sxx(F.col("_y"), x).alias(f"sxx{i}"),
                F.regr_syy(F.col("_y"), x).alias(f"syy{i}"),
                F.regr_sxy(F.col("_y"), x).alias(f"sxy{i}"),
            ]
        wide = base.agg(*aggs)
        rows = []
        for i, c in enumerate(numeric):
            ok = (F.col(f"c{i}") >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0)
            r2 = F.col(f"sxy{i}") * F.col(f"sxy{i}") / (F.col(f"sxx{i}") * F.col(f"syy{i}"))
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit("numerical").alias("role"),
                                 F.when(ok, r2).alias("score")))
        parts.append(wide.select(F.inline(F.array(*rows))))
    if categorical:
        cells = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_s{i}").alias("value")) for i, c in enumerate(categorical)]
        )
        groups = (
            base.where(F.col("_y").isNotNull())
            .select("_y", F.inline(cells))
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("ng"), F.sum("_y").alias("sy"), F.sum(F.col("_y") * F.col("_y")).alias("syy"))
        )
        per = groups.groupBy("column_name").agg(
            F.sum("ng").alias("N"),
            F.sum("sy").alias("S"),
            F.sum("syy").alias("Q"),
            F.sum(F.col("sy") * F.col("sy") / F.col("ng")).alias("B"),
        )
        ss_tot = F.col("Q") - F.col("S") * F.col("S") / F.col("N")
        ss_b = F.col("B") - F.col("S") * F.col("S") / F.col("N")
        eta = F.when(ss_tot > 1e-12 * F.greatest(F.col("Q"), F.lit(1.0)), F.least(F.greatest(ss_b / ss_tot, F.lit(0.0)), F.lit(1.0)))
        parts.append(per.select("column_name", F.lit("categorical").alias("role"), eta.alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rank_features(
    df: DataFrame, target: str, target_num: Column, k: int = 6, max_missing_pct: float = 70.0
) -> DataFrame:
    """column_name, role, score, rank: the k eligible columns most associated with the target.

    Eligibility is :func:`screen_features`; ties go to the smaller column name.
    """
    screen = screen_features(df, target, max_missing_pct).where("eligible").select("column_name")
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in df.columns if c != target and isinstance(types[c], T.NumericType)]
    categorical = [c for c in df.columns if c != target and isinstance(types[c], T.StringType)]
    if not numeric and not categorical:
        return df.sparkSession.createDataFrame([], "column_name string, role string, score double, rank int")
    # Scores of every typed column, kept only where the screen passes it: the plan stays
    # lazy and nothing is collected to decide which columns to score.
    scores = (
        association_scores(df, target_num, numeric, categorical)
        .where(F.col("score").isNotNull())
        .join(F.broadcast(screen), "column_name")
    )
    top = scores.orderBy(F.col("score").desc(), F.col("column_name")).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("score").desc(), F.col("column_name"))
    return top.select("column_name", "role", "score", F.row_number().over(w).cast("int").alias("rank"))


BANDS = ("below_q1", "q1_to_q3", "above_q3")


def target_rate_by_quartile(df: DataFrame, columns: Sequence[str], target_num: Column, exact: bool = True) -> DataFrame:
    """column_name, band, n, rate: outcome rate below Q1, from Q1 to Q3, and above Q3."""
    spark = df.sparkSession
    qs = quantiles(long_numeric(df, columns), ["column_name"], (0.25, 0.75), exact=exact).select(
        "column_name", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")
    )
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _c(c).cast("double").alias("value")) for c in columns]
    )
    v = F.col("value")
    band = (
        F.when(v < F.col("q1"), F.lit(BANDS[0]))
        .when(v <= F.col("q3"), F.lit(BANDS[1]))
        .otherwise(F.lit(BANDS[2]))
    )
    rates = (
        df.select(target_num.cast("double").alias("_y"), F.inline(cells))
        .where(v.isNotNull())
        .join(F.broadcast(qs), "column_name")
        .groupBy("column_name", band.alias("band"))
        .agg(F.count("_y").alias("n"), F.avg("_y").alias("rate"))
    )
    grid = spark.createDataFrame([(c, b) for c in columns for b in BANDS], "column_name string, band string")
    return grid.join(rates, ["column_name", "band"], "left").select(
        "column_name", "band", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rate"
    )


def target_rate_by_threshold(df: DataFrame, cuts: Mapping[str, Sequence[float]], target_num: Column) -> DataFrame:
    """column_name, range_pos, lo, hi, n, rate over the ranges (-inf, c1], (c1, c2], ..., (ck, +inf).

    A value equal to a cut falls in the lower range; rows with a null value are left out.
    """
    spark = df.sparkSession
    grid_rows = []
    for c, cs in cuts.items():
        cs = sorted(float(x) for x in cs)
        ends = [None] + cs + [None]
        for pos in range(len(cs) + 1):
            grid_rows.append((c, pos + 1, ends[pos], ends[pos + 1]))
    grid = spark.createDataFrame(grid_rows, "column_name string, range_pos int, lo double, hi double")

    def pos_expr(name, cs):
        x = _c(name).cast("double")
        cs = sorted(float(v) for v in cs)
        e = F.lit(len(cs) + 1)
        for i in range(len(cs) - 1, -1, -1):
            e = F.when(x <= F.lit(cs[i]), F.lit(i + 1)).otherwise(e)
        return e

    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), _c(c).isNotNull().alias("present"), pos_expr(c, cs).alias("range_pos"))
            for c, cs in cuts.items()
        ]
    )
    rates = (
        df.select(target_num.cast("double").alias("_y"), F.inline(cells))
        .where("present")
        .groupBy("column_name", "range_pos")
        .agg(F.count("_y").alias("n"), F.avg("_y").alias("rate"))
    )
    return grid.join(rates, ["column_name", "range_pos"], "left").select(
        "column_name", "range_pos", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rate"
    )


def extreme_segments(rates: DataFrame, k: int = 3) -> DataFrame:
    """column_name, side, rank, value, n, rate: the k highest and k lowest rates per column.

    ``rates`` is a :func:`target_rate_by_category` table; values with n = 0 are left out.
    Ties on rate go to the smaller value.
    """
    r = rates.where(F.col("n") > 0)
    hi = Window.partitionBy("column_name").orderBy(F.col("rate").desc(), F.col("value"))
    lo = Window.partitionBy("column_name").orderBy(F.col("rate").asc(), F.col("value"))
    ranked = r.select(
        "column_name", "value", "n", "rate",
        F.row_number().over(hi).alias("_rh"),
        F.row_number().over(lo).alias("_rl"),
    )
    sides = ranked.select(
        "column_name", "value", "n", "rate",
        F.inline(F.array(
            F.struct(F.lit("high").alias("side"), F.col("_rh").alias("rank")),
            F.struct(F.lit("low").alias("side"), F.col("_rl").alias("rank")),
        )),
    )
    return sides.where(F.col("rank") <= k).select(
        "column_name", "side", F.col("rank").cast("int").alias("rank"), "value", "n", "rate"
    )


def strongest_correlates(corr: DataFrame, target: str) -> DataFrame:
    """column_name, r, direction, rank: features by positive and by negative correlation.

    ``corr`` is a correlation table (x, y, r). Within each direction rank 1 is the largest
    |r|, ties to the smaller name; r = 0 and null give no row.
    """
    rows = corr.where((F.col("y") == target) & (F.col("x") != target) & F.col("r").isNotNull() & (F.col("r") != 0))
    direction = F.when(F.col("r") > 0, F.lit("positive")).otherwise(F.lit("negative"))
    w = Window.partitionBy("direction").orderBy(F.abs(F.col("r")).desc(), F.col("column_name"))
    return (
        rows.select(F.col("x").alias("column_name"), "r", direction.alias("direction"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
    )


def quality_issues(null_pct: DataFrame, outliers: DataFrame, skew: DataFrame, skew_limit: float = 1.0) -> DataFrame:
    """column_name, issue, measure: one row per null, outlier or skew finding."""
    nulls = null_pct.where(F.col("null_pct") > 0).select(
        "column_name", F.lit("nulls").alias("issue"), F.col("null_pct").cast("double").alias("measure")
    )
    outs = outliers.where(F.col("outlier_count") > 0).select(
        "column_name", F.lit("outliers").alias("issue"), F.col("outlier_count").cast("double").alias("measure")
    )
    sk = skew.where(F.abs(F.col("skew")) > skew_limit).select(
        "column_name", F.lit("skew").alias("issue"), F.col("skew").cast("double").alias("measure")
    )
    return nulls.unionByName(outs).unionByName(sk)


def rate_rollup(
    df: DataFrame,
    first: str,
    second: str,
    target_num: Column,
    names: Sequence[str] | None = None,
    levels: Sequence[str] = ("pair", "first", "all"),
) -> DataFrame:
    """level, <first>, <second>, n, rate: outcome rate per pair, per first value, and overall.

    A rollup in one aggregation; a null data value forms its own group, told apart from a
    rollup total by its grouping id.
    """
    a, b = names if names else (first, second)
    g = (
        df.select(_c(first).alias(a), _c(second).alias(b), target_num.cast("double").alias("_y"))
        .where(F.col("_y").isNotNull())
        .rollup(a, b)
        .agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("rate"), F.grouping_id().alias("_g"))
    )
    level = F.when(F.col("_g") == 0, levels[0]).when(F.col("_g") == 1, levels[1]).otherwise(levels[2])
    return g.select(level.alias("level"), a, b, "n", "rate")
