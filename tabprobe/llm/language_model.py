"""Score texts with a smoothed n-gram model, run as a weighted automaton with failure arcs.

The states of the automaton are the runs of up to two words that training has seen. Reading a
word follows the state's arc for it, or, if there is none, pays for the failure and goes on from
the next shorter run. One pass from left to right carries the state and adds up log-probabilities.

No run is dropped, so the model grows with the corpus, and no task ever holds all of it. Documents
are dealt to blocks of bounded size. Each block counts its own words and runs; the counts meet by
ranges of keys, and a block gets back what other blocks add to its own, in the order of its keys.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.llm.language import held_out
from tabprobe.llm.rows import in_small_batches
from tabprobe.llm.words import chunks, mix, word_hashes
from tabprobe.session import stored

ORDER = 3
#: How many occurrences of a context the shorter one's probabilities weigh as much as.
PRIOR = 2.0
#: Added to every word's count; one more word stands for all that training has not seen.
ADDED = 0.1
BLOCK_BYTES = 16 << 20
#: Words and runs are told apart by keys of so many bits: among 10**13 runs, one in 7,000 shares its key.
KEY_BITS = 56
#: The hash that stands for the end of a text; no word is likely to have it.
END = np.uint64(0x1F83D9ABFB41BD6B)


def token_hashes(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's words and its end, and the texts' offsets."""
    words, offsets = word_hashes(part)
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def run_keys(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each length up to ``ORDER``, the key of the run that ends at each token; 0 if its text
    begins later than that."""
    place = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    runs = [hashes]
    while len(runs) < ORDER:
        runs.append(mix(_before(runs[-1]) * np.uint64(0xD6E8FEB86659FD93) + hashes))
    return [np.where(place >= i, run >> np.uint64(64 - KEY_BITS), np.uint64(0)) for i, run in enumerate(runs)]


def _before(values: np.ndarray) -> np.ndarray:
    """Each token's value is that of the token before it."""
    return np.concatenate([np.zeros(1, dtype=values.dtype), values[:-1]])


@dataclass
class Counts:
    """Sorted keys, and how often each occurs in training."""

    keys: np.ndarray
    n: np.ndarray

    @classmethod
    def total(cls, keys: list[np.ndarray], n: list[np.ndarray]) -> Counts:
        every = np.concatenate([np.empty(0, dtype=np.uint64), *keys])
        order = np.argsort(every)
        every = every[order]
        first = np.flatnonzero(np.diff(every, prepend=~every[:1]))
        sums = np.add.reduceat(np.concatenate(n)[order], first) if len(first) else np.empty(0, dtype=np.int64)
        return cls(every[first], sums)

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), dtype=np.int64)
        wanted, place = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.n[at], 0)[place]


def count_runs(texts: list[str | None], train: np.ndarray) -> tuple[Counts, Counts]:
    """All words, and all longer runs, of ``texts``, with their number in those to ``train`` on."""
    held: tuple[list[Counts], list[Counts]] = ([], [])
    for start, part in chunks(texts):
        hashes, offsets = token_hashes(part)
        weight = np.repeat(train[start : start + len(part)], np.diff(offsets)).astype(np.int64)
        words, *longer = run_keys(hashes, offsets)
        held[0].append(Counts.total([words], [weight]))
        held[1].append(Counts.total([run[run > 0] for run in longer], [weight[run > 0] for run in longer]))
    words, runs = (Counts.total([c.keys for c in some], [c.n for c in some]) for some in held)
    return words, runs


@dataclass
class Automaton:
    """The part of the model that some texts need: their words and runs, with counts of all training.

    A state is how many of the words before a token are its context. An arc's weight mixes the run's
    share of its context with the word's probability in the next shorter one.
    """

    words: Counts
    runs: Counts
    tokens: int  # in training
    kinds: int  # distinct ones

    def score(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[float]]:
        """Each token's count and log10 probability without context, and each text's log10 probability."""
        keys = run_keys(hashes, offsets)
        seen = [self.words.of(keys[0]), *map(self.runs.of, keys[1:])]
        chance = (seen[0] + ADDED) / (self.tokens + ADDED * (self.kinds + 1))
        arcs, failures = [np.log10(chance)], [np.zeros(len(hashes))]
        for n, context in zip(seen[1:], map(_before, seen)):
            chance = (n + PRIOR * chance) / (context + PRIOR)
            arcs.append(np.log10(chance))
            failures.append(np.log10(PRIOR / (context + PRIOR)))
        # the longest run that training has seen, of those that end at the token
        longest = np.sum([n > 0 for n in seen], axis=0).tolist()
        weights, lost = [a.tolist() for a in arcs], [f.tolist() for f in failures]
        totals = []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            state, total = 0, 0.0
            for i in range(start, end):
                known = longest[i]
                while state and state >= known:  # no arc for this word
                    total += lost[state][i]
                    state -= 1
                total += weights[state][i]
                state = known if known < ORDER else ORDER - 1
            totals.append(total)
        return seen[0], arcs[0], totals


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all lowest bytes first, so that the high ones, mostly zero, take no room."""
    coder = zlib.compressobj(level=1, strategy=zlib.Z_RLE)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return coder.compress(planes) + coder.flush()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, which are small."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


def _merge(rows: pd.DataFrame) -> Iterator[dict]:
    """Per block, what the others add to the counts of its keys; with block -1, the totals of the words."""
    for is_word, some in rows.groupby("is_word"):
        keys = [_unpacked_keys(k) for k in some["keys"]]
        own = [_unpacked(n).astype(np.int64) for n in some["n"]]
        total = Counts.total(keys, own)
        if is_word:
            yield {"block": -1, "tokens": int(total.n.sum()), "kinds": int((total.n > 0).sum())}
        for block, place, k, n in zip(some["block"], some["range"], keys, own):
            others = total.n[np.searchsorted(total.keys, k)] - n
            yield {"block": block, "range": place, "is_word": is_word, "n": _packed(others)}


def score_documents(docs: DataFrame, training) -> DataFrame:
    """Score every document with a model of those for which the column ``training`` is true.

    ``docs`` has a unique doc_id and a text; a null text is empty and has only its end. Returns
    doc_id, n_tokens, n_known (seen in training), train_tokens, base_score (log10 probability
    from word counts alone) and score (from the automaton). Scores of an untrained model are 0.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = in_small_batches(docs).select(
        "doc_id", "text", F.coalesce(training, F.lit(False)).alias("train"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    )

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        bounds = np.array([(i << KEY_BITS) // blocks for i in range(1, blocks)], dtype=np.uint64)
        for is_word, found in zip((True, False), count_runs(rows["text"].tolist(), rows["train"].to_numpy())):
            edges = [0, *np.searchsorted(found.keys, bounds).tolist(), len(found.keys)]
            out += [
                (i, rows["block"].iloc[0], is_word, _packed_keys(found.keys[a:b]), _packed(found.n[a:b]))
                for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b
            ]
        return pd.DataFrame(out, columns=["range", "block", "is_word", "keys", "n"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_merge(rows), columns=["block", "range", "is_word", "n", "tokens", "kinds"])

    counted = dealt.groupBy("block").applyInPandas(count, "range long, block long, is_word boolean, keys binary, n binary")
    shared = stored(counted.groupBy("range").applyInPandas(
        merge, "block long, range long, is_word boolean, n binary, tokens long, kinds long"
    ), "shared-counts")
    tokens, kinds = shared.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "kinds")]).first()

    def score(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        words, runs = count_runs(rows["text"].tolist(), rows["train"].to_numpy())
        for is_word, ranges in others.sort_values("range").groupby("is_word"):
            (words if is_word else runs).n += np.concatenate([_unpacked(n) for n in ranges["n"]]).astype(np.int64)
        model = Automaton(words, runs, tokens, kinds)
        out = []
        for start, part in chunks(rows["text"].tolist()):
            hashes, offsets = token_hashes(part)
            seen, alone, totals = model.score(hashes, offsets)
            out.append(pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy()[start : start + len(part)], "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat((seen > 0).astype(np.int64), offsets[:-1]), "train_tokens": tokens,
                "base_score": np.add.reduceat(alone, offsets[:-1]), "score": totals,
            }))
        return pd.concat(out)

    needed = shared.where("block >= 0").select("block", "range", "is_word", "n")
    return dealt.groupBy("block").cogroup(needed.groupBy("block")).applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def score_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, ~held_out(F.col("doc_id"), 10))
    return scored.select("doc_id", held_out(F.col("doc_id"), 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
