import numpy as np
from tabprobe.llm.nearest_vectors import nearest_vectors
from tabprobe.llm.url_filter import judge_pages


def test_written_rules_come_before_mined_ones(spark):
    judged = spark.createDataFrame([(f"http://{'spam' if i % 2 else 'news'}{'-farm' if i % 4 == 1 else ''}.test/{i}", bool(i % 2)) for i in range(80)] + [(None, None)], "url string, bad boolean")
    urls = [
        "HTTP://Sub.Example.NET/en/1?q", "http://a.net/x", "http://a.net", "https://example.com/de/", "x", None, "http://WWW.b.org/fr/#t",
        "http://spam.test/9", "http://news.test/9", "http://notnet/", "http://spam.net/en/", "http://a://b/c", "http://é.org/fr/",
    ]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, mined string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, judged).collect()}
    assert got == {
        0: ("sub.example.net", "/en/1", "example.net/en/", "allow"), 1: ("a.net", "/x", "net/", "block"), 2: ("a.net", "", None, "allow"),
        3: ("example.com", "/de/", "example.com/de/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("www.b.org", "/fr/", "org/fr/", "allow"), 7: ("spam.test", "/9", None, "block"), 8: ("news.test", "/9", None, "allow"),
        9: ("notnet", "/", None, "allow"), 10: ("spam.net", "/en/", "net/", "block"), 11: ("a:", "//b/c", None, "allow"), 12: ("é.org", "/fr/", "org/fr/", "allow"),
    }
    assert judge_pages(pages.limit(0), judged.limit(0)).collect() == []


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((1500, 16)).astype(np.float32)
    points[200:900] = points[200]  # a large group of copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15), (5004, []), (5005, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 1500, 100))
    hits = 0
    for q, found in got.items():
        distance = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10].tolist()
        assert sorted(found) == list(range(1, 11)) and all(abs(distance[v] - s) < 1e-9 for v, s in found.values())
        hits += len(set(best) & {v for v, _ in found.values()})
    assert hits >= 0.9 * 10 * len(got)
    assert [v for v, _ in (got[200][i] for i in range(1, 11))] == list(range(201, 211))
    assert nearest_vectors(vectors.limit(0), vectors).collect() == []
