"""Exact quantiles against NumPy, including brackets too narrow to hold their ranks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabprobe.operators.quantiles import exact_quantiles


def _long(spark, groups):
    data = [(g, float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(data, "column_name string, value double")


@pytest.mark.parametrize("accuracy", [3, 50, 20000])
def test_matches_numpy(spark, accuracy):
    rng = np.random.default_rng(7)
    groups = {
        "skewed": rng.lognormal(0, 2, 3000).round(3),
        "ties": rng.integers(0, 5, 2000),
        "one": np.array([42.0]),
        "two": np.array([1.0, 9.0]),
    }
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.column_name: r.q for r in exact_quantiles(_long(spark, groups), ["column_name"], probs, accuracy).collect()}
    for g, vals in groups.items():
        assert got[g] == pytest.approx(np.quantile(vals, probs).tolist(), rel=1e-12, abs=1e-12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60))
def test_property_small_groups(spark, values):
    got = exact_quantiles(_long(spark, {"g": values}), ["column_name"], [0.25, 0.5, 0.75], accuracy=4).collect()[0].q
    assert got == pytest.approx(np.quantile(np.array(values, float), [0.25, 0.5, 0.75]).tolist())


@pytest.mark.parametrize("accuracy", [3, 50, 20000])
@pytest.mark.parametrize("sorted_whole", [0, 1, 2500])
def test_large_groups_are_bracketed_and_small_ones_sorted(spark, accuracy, sorted_whole):
    rng = np.random.default_rng(8)
    groups = {"skewed": rng.lognormal(0, 2, 3000).round(3), "ties": rng.integers(0, 5, 2000), "one": np.array([42.0])}
    probs = [0.0, 0.25, 0.5, 1.0]
    got = {r.column_name: (r.n, r.q) for r in exact_quantiles(_long(spark, groups), ["column_name"], probs, accuracy, sorted_whole).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g][0] == len(vals) and got[g][1] == pytest.approx(np.quantile(vals, probs).tolist(), rel=1e-12, abs=1e-12)
