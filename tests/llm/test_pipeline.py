"""The whole preparation of a corpus, on stored tables with enough labels to learn from."""

import sys
from collections import Counter
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet").toPandas()
    return corpus_pipeline.run(spark, data_dir).toPandas().set_index("doc_id"), read("documents").set_index("doc_id"), read("benchmark"), read("labels")


def test_all_stages_take_effect(tables):
    kept, given, benchmark, labels = tables
    assert kept.columns[: len(given.columns)].tolist() == given.columns.tolist()
    assert kept.index.is_unique and set(kept.index) < set(given.index)
    assert not kept["text"].duplicated().any()
    assert kept["text"].map(lambda t: any(map(str.isalpha, t))).all()
    assert set(kept["lang"].dropna()) == set(given["lang"].dropna())
    passages = [text for text in benchmark["text"] if len(text) >= 40]
    assert any(p in t for t in given["text"].dropna() for p in passages) and not any(p in t for t in kept["text"] for p in passages)
    assert (kept["copies"] > 0).all()
    good = labels.loc[(labels["quality"] == 1) & (labels["toxic"] == 0), "doc_id"]
    assert kept.index.isin(good).sum() > 0.8 * len(good)


def test_toxic_documents_go(tables):
    # some labels are wrong, so toxic texts are told by the words that many texts labelled toxic have and no others
    kept, given, _, labels = tables
    words = given["text"].fillna("").str.lower().str.findall(r"\w+").map(set)
    held = lambda value: Counter(w for i in labels.loc[labels["toxic"] == value, "doc_id"] for w in words[i])
    toxic, clean = held(1), held(0)
    telling = {w for w, n in toxic.items() if n >= 10 and not clean[w]}
    assert len(telling) >= 5
    gone = words.map(lambda found: len(found & telling) >= 2)
    assert gone.sum() > 30 and kept.index.isin(gone.index[gone]).sum() < 0.1 * gone.sum()
