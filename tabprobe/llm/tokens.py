"""Turn texts into byte-pair tokens and back.

The words of a batch are merged together, not one by one. An index maps each pair of neighbouring
symbols to all its positions in all new words. Ranks are taken in ascending order; each merges its
pair everywhere at once, and only the lists of the pairs beside the merged places change. Every
distinct word is merged once and then looked up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tabprobe.jobs.tables import read_table
from tabprobe.llm.rows import in_small_batches, packed, unpacked

#: Largest tokenizer file that is broadcast.
MAX_FILE_BYTES = 64 << 20
#: Characters of text whose merged words a task remembers. Beyond that it starts afresh, which
#: costs time but changes no result.
REMEMBERED_CHARS = 16 << 20

# White space as the tokenizer's splitting rule knows it: the four separators \x1c-\x1f are symbols.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: Pieces between which the splitting rule always cuts: what lies between white space, with one
#: space before it, and the rest of the white space.
PIECES = re.compile(rf"\x20?{_OTHER}+|{_SPACE}+(?!{_OTHER})|{_SPACE}+")
WHITE = re.compile(_SPACE)
#: The words of ASCII pieces by the same rule; other pieces are left to the tokenizers library.
ASCII_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)|\x20?[A-Za-z]+|\x20?[0-9]+|\x20?[^\x20\nA-Za-z0-9]+|\n")
#: A line end in the vocabulary's characters, and a character that no word holds.
LINE_END, GAP = "\u010a", "\u01ff"


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable bytes stand
    for themselves, the others for the characters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairs:
    """A byte-level tokenizer file: its vocabulary, merges and special tokens."""

    def __init__(self, file: str | bytes):
        spec = json.loads(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        unsupported = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        if model.get("type") != "BPE" or not plain or spec.get("normalizer") or any(model.get(k) for k in unsupported):
            raise ValueError("only byte-level BPE tokenizers without normalization are supported")
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        if any(t.get(k) for t in spec.get("added_tokens", []) for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        vocabulary = model["vocab"]
        rule = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.split = lambda text: [word for word, _ in rule.pre_tokenize_str(text)]
        self.added = {text: np.int32(i).tobytes() for text, i in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None

        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.size = max([*vocabulary.values(), *added.values()]) + 1
        self.bytes_of = [b""] * self.size
        for token, i in [*vocabulary.items(), *added.items()]:
            known = all(c in byte_of for c in token)
            self.bytes_of[i] = bytes(byte_of[c] for c in token) if known else token.encode()

        self.merges: list[tuple[int, int, int]] = []
        made = {vocabulary[c] for c in characters}
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, ab = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if a not in made or b not in made:
                raise ValueError(f"the merge of {left} and {right} comes before the merges that make them")
            made.add(ab)
            self.merges.append((a, b, ab))
        pairs = np.array([self._pair(a, b) for a, b, _ in self.merges], dtype=np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        # for the first pairs of every word: ids and ranks by the characters' code points
        self.symbols = np.full(0x200, self.size, dtype=np.int32)
        for byte, c in enumerate(characters):
            self.symbols[ord(c)] = vocabulary[c]
            if byte < 0x80:
                self.symbols[byte] = vocabulary[c]
        first, second = np.meshgrid(self.symbols, self.symbols, indexing="ij")
        self.first_ranks = self._ranks(first, second)

    def _pair(self, a, b):
        """One number for a pair of ids; ``size`` itself stands for the gap between two words."""
        return a * (self.size + 1) + b

    def _ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or -1."""
        pairs = self._pair(first.astype(np.int64), second)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.order[at], -1)

    def _apart(self, places: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of the places where a symbol repeats, those to merge: the first, third, ... of each run."""
        kept, taken = [], -1
        for i in np.sort(places).tolist():
            if i != taken:
                kept.append(i)
                taken = after[i]
        return np.array(kept)

    def merge(self, words: Sequence[str]) -> list[bytes]:
        """The token ids of each word, as 32-bit numbers. Words are ASCII or in the vocabulary's characters."""
        if not words:
            return []
        codes = np.frombuffer((GAP + GAP.join(words) + GAP).encode("utf-32-le"), dtype=np.uint32)
        symbols = self.symbols[codes]
        before, after = np.arange(-1, len(codes) - 1), np.arange(1, len(codes) + 1)
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def index(ranks: np.ndarray, at: np.ndarray) -> None:
            """Note the places of pairs by the ranks of the pairs; -1 marks a pair that never merges."""
            found = np.flatnonzero(ranks >= 0)
            found = found[np.argsort(ranks[found], kind="stable")]
            ranks, at = ranks[found], at[found]
            edges = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for rank, start, end in zip(ranks[edges[:-1]].tolist() if len(ranks) else (), edges, edges[1:]):
                if rank in places:
                    places[rank].append(at[start:end])
                else:
                    places[rank] = [at[start:end]]
                    heappush(waiting, rank)

        index(self.first_ranks[codes[:-1], codes[1:]], before[1:])
        while waiting:
            rank = heappop(waiting)
            a, b, ab = self.merges[rank]
            i = np.concatenate(places.pop(rank))
            i = i[(symbols[i] == a) & (symbols[after[i]] == b)]  # elsewhere an earlier merge took one of the two
            if a == b:
                i = self._apart(i, after)
            if not len(i):
                continue
            j = after[i]
            right = after[j]
            symbols[i], symbols[j] = ab, -1
            after[i], before[right] = right, i
            left = before[i]
            left = left[symbols[left] != ab]  # between two merged places the pair counts once, as the right one
            first = np.concatenate([symbols[left], symbols[i]])
            second = np.concatenate([np.full(len(left), ab), symbols[right]])
            index(self._ranks(first, second), np.concatenate([left, i]))
        merged = symbols[symbols >= 0]
        gaps = (4 * np.flatnonzero(merged == self.size)).tolist()
        data = merged.tobytes()
        return [data[start + 4 : end] for start, end in zip(gaps, gaps[1:])]


class Encoder:
    """Encodes batches of texts and remembers the pieces that it has seen."""

    def __init__(self, pairs: BytePairs, remembered: int = REMEMBERED_CHARS):
        self.pairs, self.remembered = pairs, remembered
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.words, self.chars = dict(self.pairs.added), {}, 0

    def _pieces(self, text: str) -> list[str]:
        specials = self.pairs.specials
        if specials is None or not specials.search(text):
            return PIECES.findall(text)
        found = []
        for part in specials.split(text):
            found += [part] if part in self.pairs.added else PIECES.findall(part)
        return found

    def _learn(self, pieces: list[str], split: Callable[[str], list[str]], line_end: str) -> None:
        """Split new pieces into words, merge the new ones among these, and remember both."""
        # line ends part the pieces, so that one call splits them all; the rule cuts at each of them
        found = split("\n".join(pieces))
        words = list(set(found).difference(self.words))
        self.words.update(zip(words, self.pairs.merge(words)))
        ids = list(map(self.words.__getitem__, found))
        edges = [-1, *[i for i, word in enumerate(found) if word == line_end], len(found)]
        for piece, start, end in zip(pieces, edges, edges[1:]):
            self.pieces[piece] = ids[start + 1] if end - start == 2 else b"".join(ids[start + 1 : end])
        self.chars += sum(map(len, pieces)) + sum(map(len, words))

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The token ids of each text; null counts as empty."""
        if self.chars > self.remembered:
            self._forget()
        split = [self._pieces(text) if isinstance(text, str) else [] for text in texts]
        plain, other = [], []
        for piece in set().union(*split).difference(self.pieces):
            if WHITE.match(piece, len(piece) - 1):  # always a word of its own
                self.pieces[piece] = self.pairs.merge([self.pairs.split(piece)[0]])[0]
            else:
                (plain if piece.isascii() else other).append(piece)
        self._learn(plain, ASCII_WORDS.findall, "\n")
        self._learn(other, self.pairs.split, LINE_END)
        known = self.pieces.__getitem__
        return [np.frombuffer(b"".join(map(known, pieces)), dtype=np.int32) for pieces in split]


@lru_cache(maxsize=2)
def _loaded(file: bytes) -> BytePairs:
    return BytePairs(file)


def _read(tokenizer: str | None) -> bytes:
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    with open(path, "rb") as file:
        return file.read()


def _with_result(df: DataFrame, name: str, result: Column) -> DataFrame:
    return unpacked(packed(in_small_batches(df)), df.columns, {name: result})


def encode_texts(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with a column ``ids``, the tokens of the text.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library; by default
    ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names. The
    strings of special tokens in a text become these tokens, and none are added. Null and empty
    texts have no tokens.
    """
    file = docs.sparkSession.sparkContext.broadcast(_read(tokenizer))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(_loaded(file.value))
        for texts in batches:
            yield pd.Series(encoder.encode(texts), index=texts.index, dtype=object)

    return _with_result(docs, "ids", encode(F.col("row").getField(text)))


def decode_ids(docs: DataFrame, tokenizer: str | None = None, ids: str = "ids") -> DataFrame:
    """``docs`` with a column ``decoded``, the text that the tokens stand for.

    Special tokens are kept as their strings, ids that the vocabulary lacks are left out, and bytes
    that form no character become U+FFFD. No tokens, or null, give an empty text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(_loaded(_read(tokenizer)).bytes_of)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        bytes_of = sent.value

        def text(row) -> str:
            if row is None:
                return ""
            known = row[(row >= 0) & (row < len(bytes_of))].astype(np.int64).tolist()  # a null arrives as NaN
            return b"".join([bytes_of[i] for i in known]).decode("utf-8", "replace")

        return rows.map(text)

    return _with_result(docs, "decoded", decode(F.col("row").getField(ids)))


def tokens_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number of its tokens, and digests of their ids and of the text they decode to."""
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "ids")
    return decode_ids(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
