"""Byte-pair tokens against the tokenizers library, which is the definition of what is right."""

import os

import pytest
from tokenizers import Tokenizer

from tabprobe.llm.tokens import BytePairs, Encoder, decode_ids, encode_texts

# made up: white space of all kinds, contractions, special tokens, long runs, symbols of new Unicode versions
TEXTS = [
    "", " ", "plain words, and more words.", "  two  spaces \n\n\t end \r\n", "don't they'll 'tis 'S", "aaaa" * 700, "ab" * 999 + " " * 999,
    "<|endoftext|>", "x<|endoftext|><|endoftext|> y <|endoftext", "\x00a\x1c\x1d b\x85c　​", "naïve ½²٣ 日本語 𝔘𝔫 ՘a 🙂🙂", "Ġ Ċ",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_the_tokenizers_library_and_round_trips(make_docs, path):
    expected = Tokenizer.from_file(path).encode_batch(TEXTS, add_special_tokens=False)
    rows = decode_ids(encode_texts(make_docs(dict(enumerate([*TEXTS, None]))))).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == [e.ids for e in expected] + [[]]
    assert [r["decoded"] for r in rows] == [*TEXTS, ""]
    assert rows[0]["id"] == "x" and rows[0]["row"] == "y"


def test_forgetting_words_changes_nothing(path):
    with open(path, "rb") as file:
        pairs = BytePairs(file.read())
    forgetful, other = Encoder(pairs, remembered=0), Encoder(pairs)
    for texts in (TEXTS, TEXTS[::-1], [None]):
        assert [a.tolist() for a in forgetful.encode(texts)] == [b.tolist() for b in other.encode(texts)]


def test_decodes_broken_and_unknown_ids(spark):
    ids = spark.createDataFrame([(1, [128, 15496]), (2, None), (3, [15496, None, -1, 10**9])], "doc_id long, ids array<int>")
    found = {r["doc_id"]: r["decoded"] for r in decode_ids(ids).collect()}
    assert found == {1: "�Hello", 2: "", 3: "Hello"}


def test_empty_table(make_docs):
    assert decode_ids(encode_texts(make_docs({}))).columns[-2:] == ["ids", "decoded"]
    assert decode_ids(encode_texts(make_docs({}))).count() == 0
