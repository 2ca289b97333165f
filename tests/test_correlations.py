"""Correlations against NumPy, pair by pair."""

import numpy as np
import pytest

from tabprobe.operators.profile import correlation_matrix


def _matrix(df):
    return {(row["x"], row["y"]): row["r"] for row in correlation_matrix(df).collect()}


def test_hundreds_of_columns_with_gaps(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(60, 300)) + rng.normal(size=(60, 1)) + np.arange(300) * 1e4
    values[rng.random(values.shape) < 0.2] = np.nan
    names = [f"c.{i}" for i in range(300)]
    rows = [[None if v != v else float(v) for v in row] for row in values]
    found = _matrix(spark.createDataFrame(rows, ", ".join(f"`{n}` double" for n in names)).repartition(3))
    assert len(found) == 300 * 300
    for i, j in [(0, 1), (7, 299), (150, 20), (5, 5)]:
        both = ~np.isnan(values[:, i]) & ~np.isnan(values[:, j])
        assert found[names[i], names[j]] == pytest.approx(np.corrcoef(values[both, i], values[both, j])[0, 1], abs=1e-9)


def test_small_steps_far_from_the_mean(spark):
    near = [(1e7 + i, float(i), 1e7) for i in range(3)]
    found = _matrix(spark.createDataFrame(near + [(0.0, None, 0.0)] * 100, "x double, y double, z double"))
    assert found["x", "y"] == found["y", "x"] == pytest.approx(1)
    assert found["y", "z"] is None  # z is constant where y is present
    assert found["x", "x"] == found["z", "z"] == 1


def test_constant_empty_and_lone_values(spark):
    found = _matrix(spark.createDataFrame([(0.1, 1, None), (0.1, 2, None), (None, 4, 3.0)], "same double, n int, lone double"))
    assert found == {(x, y): 1.0 if x == y == "n" else None for x in ("same", "n", "lone") for y in ("same", "n", "lone")}
    assert set(_matrix(spark.createDataFrame([], "a double, b double")).values()) == {None}
