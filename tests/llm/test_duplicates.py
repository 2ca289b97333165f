import re
from itertools import combinations

import numpy as np
from tabprobe.llm import line_dedup
from tabprobe.llm.groups import connected_groups
from tabprobe.llm.near_duplicates import near_duplicate_groups
from tabprobe.llm.words import PUNCTUATION, word_hashes


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _expected(texts, width, percent):
    sets, group = {i: _shingles(t, width) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_groups_equal_comparing_all_pairs(make_docs, prose):
    texts = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "ONE", 5: "one two", 6: "İ one\u00a0two"}
    base = prose(200).split()
    for i in range(10, 40):  # a chain in which each text differs by a few words from the one before
        base[(i * 7) % 200] = f"new{i}"
        texts[i] = " ".join(base)
    texts |= {50 + i: prose(3000 if i == 0 else 40) for i in range(5)}
    texts |= {60 + i: texts[51].upper() for i in range(30)}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(make_docs(texts), 3, 85).collect()}
    assert got == _expected(texts, 3, 85)


def test_links_among_many_texts_just_below_the_threshold(make_docs, prose):
    rng = np.random.default_rng(3)
    template = prose(400).split()

    def changed(words, n):
        words = list(words)
        for at in rng.choice(np.arange(2, 398, 4), n, replace=False):
            words[at] = prose(1)
        return words

    texts = {i: changed(template, 7) for i in range(300)}
    texts |= {1000 + i: changed(texts[i], 8) for i in range(40)}
    texts = {i: " ".join(words) for i, words in texts.items()}
    expected = _expected(texts, 3, 85)
    assert len({group for _, group in expected.values()}) > 100
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(make_docs(texts), 3, 85).collect()}
    assert got == expected


def test_no_documents_and_no_links(make_docs):
    assert near_duplicate_groups(make_docs({})).collect() == []
    assert [r.component_id for r in near_duplicate_groups(make_docs({4: "a b c"})).collect()] == [4]


def test_connected_groups_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    got = {r.node: r.group for r in connected_groups(links).collect()}
    assert got == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_word_hashes_follow_words():
    hashes, offsets = word_hashes([b"Ab  cd\n", b"", b"ab", b"\x1fab"])
    assert offsets.tolist() == [0, 2, 2, 3, 4]
    assert hashes[0] == hashes[2] and len(set(hashes.tolist())) == 3
    assert len(word_hashes([b"a,b c"], PUNCTUATION)[0]) == 3


LONG = "this line is repeated often"
TEXTS = {1: f"{LONG}\nown one", 2: f"  {LONG.upper()} \nshort\n", 5: f"x\n{LONG}\n{LONG}", 3: None, 4: "short", 6: "short", 7: "short"}


def _clean(docs, index):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs, index).collect()}


def test_repeated_lines_stay_in_the_last_document(make_docs):
    docs = make_docs(TEXTS)
    got = _clean(docs, line_dedup.build_index(docs))
    assert got[1] == ("own one", 2, 1) and got[2] == ("short\n", 3, 1)
    assert got[5] == (TEXTS[5], 3, 0) and got[3] == ("", 1, 0) and got[4] == ("short", 1, 0)


def test_additions_and_deletions_give_the_index_of_what_is_left(make_docs):
    index = line_dedup.build_index(make_docs({i: TEXTS[i] for i in (1, 2)}))
    rows = lambda index: sorted(map(tuple, index.repeated.collect()))
    assert rows(index) == []
    index = line_dedup.add_documents(index, make_docs({i: TEXTS[i] for i in (3, 4, 5)}))
    assert rows(index) == rows(line_dedup.build_index(make_docs(TEXTS)))
    assert _clean(make_docs(TEXTS), index)[1][0] == "own one"
    index = line_dedup.delete_documents(index, make_docs({5: ""}))
    assert rows(index) == [] and _clean(make_docs(TEXTS), index)[1][0] == TEXTS[1]


def test_cuckoo_filter_keeps_what_went_in():
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000)
    held = line_dedup.CuckooFilter.build(keys)
    assert held.may_contain(keys).all() and held.may_contain(keys + 12345).mean() < 0.01
    assert all(held.delete(int(k)) for k in keys[:2500]) and held.may_contain(keys[2500:]).all()
    assert held.may_contain(keys[:2500]).mean() < 0.01
