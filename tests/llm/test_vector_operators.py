"""Whitening and clustering against plain NumPy and integer arithmetic."""

from hashlib import sha256

import numpy as np
import pytest

from tabprobe.llm.clustering import Bisectors, cluster_vectors
from tabprobe.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, id string, index int"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: some correlated, many copies of one, and a few that no fit can use."""
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(900, 64)) @ np.diag(np.linspace(1, 0.05, 64)) * 0.3).astype(np.float32)
    good[500:800] = good[7]
    return good


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [], [None] * 64, [float("nan")] * 64, [float("inf")] * 64, [0.5] * 63]
    rows = [(3 * i, v.tolist()) for i, v in enumerate(vectors)] + [(10_000 + i, v) for i, v in enumerate(odd)]
    return spark.createDataFrame([(*row, "x", "y", 0) for row in rows], SCHEMA).repartition(5)


def test_whitening_equals_numpy(table, vectors):
    found = whiten(table).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = ((x - sums / n) @ directions[:, :-5:-1]) / np.sqrt(values[:-5:-1])
    got = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert np.allclose(found["explained"].to_numpy()[:4], values[:-5:-1] / values.sum())
    assert found["deviation"].tolist() == np.repeat(np.square(n * x - sums).sum(axis=1), 4).tolist()
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9


def test_whitening_of_tables_that_vary_in_few_directions(spark):
    schema = "vec_id long, embedding array<double>"
    line = whiten(spark.createDataFrame([(i, [i * 1.0, i * 2.0, 5.0]) for i in range(4)], schema)).collect()
    assert {r["component"] for r in line} == {1} and line[0]["explained"] == pytest.approx(1)
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0


def plain_clusters(ids, x, k=16, rounds=3):
    """The same clusters by measuring every distance."""
    order = sorted(range(len(ids)), key=lambda i: sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = [x[i].tolist() for i in order[:k]]
    nearest = lambda: np.square(x[:, None] - np.array(centroids)[None]).sum(axis=2).argmin(axis=1)
    for _ in range(rounds):
        clusters = nearest()
        for c in set(clusters.tolist()):
            own = x[clusters == c]
            centroids[c] = [int(s) // len(own) for s in own.sum(axis=0)]
    return nearest(), centroids


def test_clusters_equal_those_by_all_distances(table, vectors):
    found = cluster_vectors(table).toPandas().sort_values("vec_id")
    x = np.floor(64 * vectors.astype(float)).astype(int)
    clusters, centroids = plain_clusters(found["vec_id"].tolist(), x)
    distance = np.square(x - np.array(centroids)[clusters]).sum(axis=1)
    assert found["cluster"].tolist() == clusters.tolist() and found["distance"].tolist() == distance.tolist()
    assert set(found["inertia"]) == {distance.sum()}
    assert found["cluster_inertia"].tolist() == [distance[clusters == c].sum() for c in clusters]
    assert found["centroid_sha256"].tolist() == [sha256(",".join(map(str, centroids[c])).encode()).hexdigest() for c in clusters]


def test_ties_go_to_the_smaller_number():
    planes = Bisectors([[4, 0], [0, 0], [0, 0], [0, 4]])
    assert planes.nearest(np.array([[2, 0], [0, 0], [0, 2], [9, 9]])).tolist() == [0, 1, 1, 0]


def test_fewer_vectors_than_clusters(spark):
    schema = "vec_id long, embedding array<double>"
    few = cluster_vectors(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema), width=2).collect()
    assert len(few) == 2 and {r["cluster"] for r in few} == {0} and {r["inertia"] for r in few} == {0}
    assert cluster_vectors(spark.createDataFrame([(1, None)], schema)).count() == 0
