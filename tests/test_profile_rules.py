"""Small hand-built inputs for each rule of the profile, charts and target analysis."""

import math

import pytest
from pyspark.sql import functions as F

from tabprobe.functions.nulls import normalize_nulls
from tabprobe.functions.rounding import round2
from tabprobe.functions.target import encode_target
from tabprobe.operators import charts as C
from tabprobe.operators import insights as I
from tabprobe.operators import profile as P


def one_col(spark, values, dtype="double", name="x"):
    if dtype == "double":
        values = [None if v is None else float(v) for v in values]
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def rows(df, key="column_name"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_quartiles_interpolate_linearly(spark):
    r = rows(P.describe_numeric(one_col(spark, [1, 2, 3, 4])))["x"]
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 3.25)


def test_skew_outliers_and_z(spark):
    df = one_col(spark, [1, 2, 3, 4, 100])
    assert round(rows(P.skewness(df))["x"]["skew"], 2) == 2.23
    o = rows(P.outlier_summary(df))["x"]
    assert (o["q1"], o["q3"], o["iqr"], o["outlier_count"], o["outlier_ratio"]) == (2.0, 4.0, 2.0, 1, 0.2)
    assert (o["mean_val"], round(o["std_val"], 2), o["max_val"], round(o["max_z_score"], 2)) == (22.0, 43.62, 100.0, 1.79)


def test_value_on_fence_is_not_outlier(spark):
    df = one_col(spark, [1, 2, 3, 4, 7])
    assert P.iqr_outlier_rows(df, "x").count() == 0


def test_constant_column(spark):
    df = spark.createDataFrame([(7.0, 1.0), (7.0, 2.0), (7.0, 3.0)], "x double, y double")
    assert rows(P.skewness(df))["x"]["skew"] == 0.0
    corr = {(r.x, r.y): r.r for r in P.correlation_matrix(df).collect()}
    assert corr[("x", "y")] is None and corr[("x", "x")] is None and corr[("y", "y")] == 1.0
    assert rows(P.cardinality_flags(df))["x"]["flag"] == "CONSTANT_OR_NULL"
    z = P.z_scores(df, ["x"], keep=[]).collect()
    assert all(r["x_z"] is None for r in z)


def test_two_values_skew_is_null(spark):
    assert rows(P.skewness(one_col(spark, [1, 2])))["x"]["skew"] is None


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, None), (None, 9.0), (5.0, 7.0)], "a double, b double")
    corr = {(r.x, r.y): r.r for r in P.correlation_matrix(df).collect()}
    assert round(corr[("a", "b")], 2) == 0.92 and corr[("a", "b")] == corr[("b", "a")]


@pytest.mark.parametrize(
    "values,flag",
    [
        (["a", "b", "c"], "UNIQUE_ID"),
        (["a", "b", "c", None], "LOW_CARDINALITY"),
        ([str(i % 4) for i in range(40)], "LOW_CARDINALITY"),
        ([str(i % 5) for i in range(40)], "CATEGORICAL"),
        ([str(i % 50) for i in range(200)], "CATEGORICAL"),
        ([str(i % 51) for i in range(200)], "HIGH_CARDINALITY"),
    ],
)
def test_cardinality_classes(spark, values, flag):
    assert rows(P.cardinality_flags(one_col(spark, values, "string")))["x"]["flag"] == flag


def test_only_exact_tokens_become_null(spark):
    df = spark.createDataFrame(
        [("unknown", 1.0), ("UnKnown", float("nan")), ("unknown x", 2.0), (" yes", None), ("n/a", 3.0), ("", 4.0)],
        "s string, d double",
    )
    out = normalize_nulls(df).collect()
    assert [r.s for r in out] == [None, "UnKnown", "unknown x", " yes", "n/a", ""]
    assert [r.d for r in out] == [1.0, None, 2.0, None, 3.0, 4.0]


def test_round_half_even_after_scaling(spark):
    df = one_col(spark, [0.125, 1.015, 0.545, -0.001])
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [0.12, 1.01, 0.55, 0.0] and math.copysign(1, got[3]) == 1


def test_encode_target(spark):
    df = one_col(spark, ["yes", "no", "Yes", None], "string", "y")
    assert [r[0] for r in df.select(encode_target(F.col("y"))).collect()] == [1, 0, None, None]


def test_histogram_edges_and_counts(spark):
    vals = [0.0, 0.01, 0.02, 0.03, 0.04, 0.05, 0.06, 0.07, 0.08, 0.09, 0.1]
    h = C.histogram(one_col(spark, vals), ["x"], 10).orderBy("bin").collect()
    import numpy as np

    counts, edges = np.histogram(vals, bins=10)
    assert [r.n for r in h] == counts.tolist()
    assert [r.lo for r in h] == pytest.approx(edges[:-1].tolist())
    const = C.histogram(one_col(spark, [5.0, 5.0]), ["x"], 30).orderBy("bin").collect()
    assert const[0].lo == 4.5 and const[-1].hi == 5.5 and sum(r.n for r in const) == 2


def test_box_whiskers_and_fliers(spark):
    df = spark.createDataFrame([(float(v), "a", i) for i, v in enumerate([1, 2, 3, 4, 100])], "x double, t string, id int")
    b = C.box_stats(df, ["x"], "t").collect()[0]
    assert (b.whisker_lo, b.whisker_hi) == (1.0, 4.0)
    f = C.box_fliers(df, "x", "t", keep=["id"]).collect()
    assert [r.x for r in f] == [100.0]


def test_density_matches_direct_sum(spark):
    import numpy as np

    vals = [1.0, 2.0, 2.0, 3.5, 7.0, 8.0]
    d = C.density_curve(one_col(spark, vals), ["x"], points=200).orderBy("i").collect()
    x = np.array(vals)
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = x.min() + np.arange(200) * (x.max() - x.min()) / 199
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert [r.density for r in d] == pytest.approx(dens.tolist(), rel=1e-9)
    b = C.density_curve_binned(one_col(spark, vals), ["x"], points=200).orderBy("i").collect()
    peak = max(dens)
    assert max(abs(r.density - e) for r, e in zip(b, dens)) <= 0.01 * peak


def test_screen_and_rank(spark):
    data = [(i, f"id{i}", "a" if i % 2 else "b", float(i % 7), "yes" if i % 3 == 0 else "no", 1) for i in range(200)]
    df = spark.createDataFrame(data, "k bigint, name string, cat string, v double, y string, flat bigint")
    s = rows(I.screen_features(df, "y"))
    assert s["y"]["reason"] == "target" and s["k"]["reason"] == "identifier" and s["name"]["reason"] == "identifier"
    assert s["flat"]["reason"] == "constant" and s["cat"]["eligible"] and s["v"]["eligible"]
    r = I.rank_features(df, "y", encode_target(F.col("y"))).orderBy("rank").collect()
    assert {x.column_name for x in r} == {"cat", "v"} and [x.rank for x in r] == [1, 2]


def test_threshold_ranges_put_cut_in_lower_range(spark):
    df = spark.createDataFrame([(100.0, "yes"), (101.0, "no"), (None, "yes")], "d double, y string")
    t = I.target_rate_by_threshold(df, {"d": [100]}, encode_target(F.col("y"))).orderBy("range_pos").collect()
    assert [(r.range_pos, r.lo, r.hi, r.n, r.rate) for r in t] == [(1, None, 100.0, 1, 1.0), (2, 100.0, None, 1, 0.0)]
