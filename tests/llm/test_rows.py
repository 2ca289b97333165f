"""Documents are kept by id exactly, however full the bitmaps are."""

import pytest

from tabprobe.llm import rows


@pytest.mark.parametrize("most_bits", [1 << 30, 1 << 6])
def test_having_ids(make_docs, monkeypatch, most_bits):
    monkeypatch.setattr(rows, "MOST_BITS", most_bits)
    docs = make_docs({i * 7919 - 100_000: str(i) for i in range(2000)} | {None: "no id"})
    wanted = docs.where("text like '%3%' or doc_id is null").select("doc_id")
    found = rows.having_ids(docs, wanted)
    assert found.columns == docs.columns
    assert sorted(int(r["text"]) for r in found.collect()) == [i for i in range(2000) if "3" in str(i)]
    assert rows.having_ids(docs, wanted.where("false")).count() == 0
