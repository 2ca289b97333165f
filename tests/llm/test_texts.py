"""Operators on the text of documents. Credentials and personal data are made up for the test."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabprobe.llm import language, language_model, secret_scan, surrogates
from tabprobe.llm.decontaminate import drop_contaminated, find_passages, normalize
from tabprobe.llm.language_model import PRIOR, Automaton, count_runs, score_documents, token_hashes
from tabprobe.llm.mixing import fit_rates, mix_documents, rates_after


def test_secrets_of_each_form(make_docs):
    random = "qZ7xK2vWp9LmT4yRb8Nd"
    texts = {
        1: f'é API_KEY = "abc123" x AKIA{"Q7" * 8} token=abc {"0f" * 12}', 2: None, 3: "",
        4: f"see {random} and thethenanderingtionthe", 5: f"id 123e4567-e89b-12d3-a456-426614174000 {'A1' * 20} 2024-01-01-0000-0000 some-long-name-of-words",
        6: "paſſword=abcdefgh",
    }
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(make_docs(texts)).collect()}
    assert [k for k, _, _ in got[1]] == ["assign", "access", "hex"] and texts[1][got[1][0][1] : got[1][0][2]] == 'API_KEY = "abc123'
    assert got[2] == got[3] == got[5] == got[6] == []
    assert got[4] == [("random", 4, 4 + len(random))]


def test_random_strings_joined_to_readable_text(make_docs):
    # made-up credentials
    texts = {
        1: "client_credentials=qZ7xK2vWp9LmT4yRb8Nd", 2: "com/services/hooks/qZ7xK2vWp9LmT4yRb8Nd/settings", 3: "xkqzv-wvpjt-jhgdq-mzbqx",
        4: f"commit={'A1' * 20} request-123e4567-e89b-12d3-a456-426614174000", 5: "some-long-name-of-words/with-another_name", 6: "qZ7xK2vWp9LmT4yRb8Nd" * 5000,
    }
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.secrets] for r in secret_scan.find_secrets(make_docs(texts)).collect()}
    assert got == {1: ["qZ7xK2vWp9LmT4yRb8Nd"], 2: ["qZ7xK2vWp9LmT4yRb8Nd"], 3: [texts[3]], 4: [], 5: [], 6: [texts[6]]}


def test_languages(make_docs):
    texts = {i: f"the house and the river number {i} with other things" for i in range(20)} | {100 + i: f"das Haus und der Fluß Nummer {i} mit anderen Dingen" for i in range(20)}
    docs = make_docs(texts, {i: "en" if i < 100 else "de" for i in texts})
    model = language.train(docs)
    new = {1: "and this is the other river", 2: "und dies ist der andere Fluß", 3: None, 4: "123 ...", 5: "", 6: "the other " * 100_000}
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(make_docs(new), model).collect()}
    assert (got[1][0], got[2][0], got[6][0]) == ("en", "de", "en") and got[3] == got[4] == got[5] == ("und", 0.0)
    assert all(0 <= s <= 1 for _, s in got.values())
    assert {r.lang_pred for r in language.identify_languages(make_docs(new), language.train(make_docs({}))).collect()} == {"und"}


def test_surrogates_are_consistent_distinct_and_of_the_same_form(make_docs):
    texts = {
        1: "mail jo.doe@example.com, card 4111 1111 1111 1111, call +1 (555) 010-9999 or 10.20.30.40.", 2: "jo.doe@example.com again, Frau Schmidt",
        3: None, 4: "nothing 12 34", 5: "Mr. John Smith wrote to Госпожа Петрова", 6: ", ".join(f"Mr. Name{c}" for c in "abcdefghijkl"),
    }
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(make_docs(texts), "key of the test").collect()}
    assert [rows[i].n_replaced for i in sorted(rows)] == [4, 2, 0, 0, 2, 12] and rows[3].text is None and rows[4].text == texts[4]
    new = re.fullmatch(r"mail (\S+)@example.com, card (4\d{3}(?: \d{4}){3}), call (\+1 \(\d{3}\) \d{3}-\d{4}) or ([\d.]+)\.", rows[1].text)
    assert new and rows[2].text.startswith(f"{new[1]}@example.com again, Frau ") and "jo.doe" not in rows[1].text
    digits = [int(d) for d in new[2].replace(" ", "")]
    assert sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    male, female = re.fullmatch(r"Mr\. (\w+) \w+ wrote to Госпожа ([А-я]+)", rows[5].text).groups()
    assert male in surrogates.NAMES["latin"]["male"] and female != "Петрова"
    assert len(set(re.findall(r"Mr\. (\w+)", rows[6].text))) == 12


def test_surrogates_where_a_form_has_few_or_none(make_docs):
    # made-up numbers and addresses
    texts = {1: "call +14155550123 or +4915550001234", 2: "write to ...@example.com", 3: " ".join(f"{c}@example.org" for c in "abcdefghijklmnopqrstuvwxyz")}
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(make_docs(texts), "key of the test").collect()}
    assert re.fullmatch(r"call \+1\d{10} or \+49\d{11}", rows[1].text) and not {"+14155550123", "+4915550001234"} & set(rows[1].text.split())
    assert re.fullmatch(r"write to \.\.\.[a-z]+@example.com", rows[2].text)
    new = rows[3].text.split()
    assert len(set(new)) == 26 and not set(new) & set(texts[3].split()) and all(re.fullmatch("[a-z]+@example.org", x) for x in new)


def test_surrogates_of_an_entity_written_in_several_ways(make_docs):
    # made-up people, numbers and addresses
    texts = {
        1: "Mr. John Smith came. Mr. Smith sat; John Smith left, and Smithson with Smith.", 2: "Mr. Smith again, but Smith's John stays",
        3: "+1 555 010 9999 or +1-555-010-9999 or +15550109999", 4: "Jo@example.com and jo@Example.com", 5: "DE44 5001 0517 5407 3249 31, DE44500105175407324931",
        6: "Smith without a title",
    }
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(make_docs(texts), "key of the test").collect()}
    given, surname = re.match(r"Mr\. (\w+) (\w+) came", rows[1].text).groups()
    assert given != "John" and surname != "Smith" and rows[1].n_replaced == 5
    assert rows[1].text == f"Mr. {given} {surname} came. Mr. {surname} sat; {given} {surname} left, and Smithson with {surname}."
    assert rows[2].text == f"Mr. {surname} again, but {surname}'s John stays" and rows[6].text == texts[6]
    numbers = rows[3].text.split(" or ")
    assert re.fullmatch(r"\+1 \d{3} \d{3} \d{4}", numbers[0]) and len({re.sub("[ -]", "", n) for n in numbers}) == 1 and numbers[0] != "+1 555 010 9999"
    first, second = re.fullmatch(r"([A-Z][a-z])@example.com and ([a-z]{2})@Example.com", rows[4].text).groups()
    assert first.lower() == second != "jo"
    spaced, plain = rows[5].text.split(", ")
    assert spaced.replace(" ", "") == plain != "DE44500105175407324931" and len(spaced) == 27


def test_passages_with_and_without_edits(spark, make_docs, prose):
    item = prose(30)
    benchmark = spark.createDataFrame([(7, item), (8, "short"), (9, None), (10, item.upper() + "!")], "item_id long, text string")
    edited = item.replace(" ", "  ", 3)[:50] + "xyz" + item[50:]
    texts = {1: prose(50) + " " + item.upper() + ". " + prose(60_000), 2: edited, 3: None, 4: "", 5: prose(300), 6: item[: len(item) // 2]}
    got = {(r.doc_id, r.item_id): r for r in find_passages(make_docs(texts), benchmark).collect()}
    assert set(got) == {(1, 7), (1, 10), (2, 7), (2, 10)} and got[1, 7].edits == 0 and 0 < got[2, 7].edits <= 4
    assert normalize(texts[1])[got[1, 7].start : got[1, 7].end] == item
    assert sorted(r.doc_id for r in drop_contaminated(make_docs(texts), benchmark).collect()) == [3, 4, 5, 6]
    assert find_passages(make_docs(texts), benchmark.limit(0)).collect() == []


def test_scores_from_counts_and_from_the_automaton(make_docs):
    texts = {i: "the cat sat on the mat" for i in range(20)} | {30: "The dog", 31: None, 32: "mat the on sat cat the"}
    train = F.col("doc_id") < 20
    got = {r.doc_id: r for r in score_documents(make_docs(texts), train).collect()}
    counts = Counter(w for i, t in texts.items() if i < 20 for w in [*t.split(), None])
    total = sum(counts.values())
    for i, text in texts.items():
        words = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(words)
        assert (got[i].n_known, got[i].train_tokens) == (sum(counts[w] > 0 for w in words), total)
    assert got[1].score > got[1].base_score and got[32].score < got[1].score
    assert score_documents(make_docs({}), train).collect() == []


def test_probabilities_of_all_next_words_add_up_to_one():
    texts = ["a b a c"] * 10 + ["b c b"] * 10 + ["c a"]
    words, runs = count_runs(texts, np.ones(len(texts), dtype=bool))
    model = Automaton(words, runs, int(words.n.sum()), len(words.keys))
    kinds = np.unique(token_hashes([t.encode() for t in texts])[0])
    assert len(kinds) == 4 and len(runs.keys) > 10
    for start in ("", "a", "a b", "c b", "unseen a", "b c"):
        begun = token_hashes([start.encode()])[0][:-1]
        score = lambda hashes: model.score(hashes, np.array([0, len(hashes)]))[2][0]
        following = [score(np.append(begun, np.uint64(h))) - (score(begun) if len(begun) else 0) for h in [*kinds, 123]]
        assert sum(10**x for x in following) == pytest.approx(1)


def test_scores_equal_a_plain_model_however_documents_are_dealt(make_docs, monkeypatch):
    rng = np.random.default_rng(3)
    texts = {i: " ".join(rng.choice(list("abcdefgh"), rng.integers(0, 30))) for i in range(60)} | {60: None, 61: "A\tnew  a b"}
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 300)
    got = {r.doc_id: r.score for r in score_documents(make_docs(texts), F.col("doc_id") < 40).collect()}
    split = {i: (*(t or "").lower().split(), None) for i, t in texts.items()}
    seen = Counter(t[i : i + k] for d, t in split.items() if d < 40 for k in (1, 2, 3) for i in range(len(t) - k + 1))
    tokens, kinds = sum(n for run, n in seen.items() if len(run) == 1), sum(len(run) == 1 for run in seen)

    def chance(run):
        if len(run) == 1:
            return (seen[run] + 0.1) / (tokens + 0.1 * (kinds + 1))
        return (seen[run] + PRIOR * chance(run[1:])) / (seen[run[:-1]] + PRIOR)

    assert got == pytest.approx({d: sum(math.log10(chance(t[max(0, i - 2) : i + 1])) for i in range(len(t))) for d, t in split.items()})


def test_rates_reach_the_targets(spark, make_docs):
    texts = {i: f"{'vile ' if i % 2 else 'fine '}word{i} text" for i in range(60)} | {60: None, 61: ""}
    labels = spark.createDataFrame([(i, "bad" if i % 2 else "good") for i in range(40)] + [(41, None), (42, "other")], "doc_id long, domain string")
    rows = mix_documents(make_docs(texts), labels, {"good": 0.8, "bad": 0.2}).collect()
    share = {d: sum(r.rate * r.n_tokens for r in rows if r.domain == d) / 180 for d in ("good", "bad")}
    assert share["good"] == pytest.approx(0.8, abs=0.05) and share["bad"] == pytest.approx(0.2, abs=0.05)
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows) and len(rows) == 62
    assert {r.rate for r in mix_documents(make_docs(texts), labels.limit(0)).collect()} == {1.0}
    assert mix_documents(make_docs({}), labels).collect() == []


def test_a_rare_domain_without_a_target_share_gets_no_use(spark):
    shares = np.repeat(np.eye(3), [899, 100, 1], axis=0)
    members = spark.createDataFrame([(10, row) for row in shares.tolist()], "n_tokens long, membership array<double>")
    rates = rates_after(shares, *fit_rates(members, np.array([0.9, 0.1, 0.0])))[0]
    assert rates[-1] == 0 and rates[:-1] == pytest.approx(1, abs=0.01)
