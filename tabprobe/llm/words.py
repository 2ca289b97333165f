"""Hashes of the words of many texts at once, in numpy.

A word is a run of bytes other than space and ``\\t``-``\\r``; the letters A-Z count as a-z.
Its hash is a polynomial over its bytes modulo 2**64, taken as a difference of running sums, so
that no Python code runs per word, and then mixed so that every bit depends on every byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
#: Also splits at every ASCII character that is no letter or digit.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def chunks(texts: Sequence[str | None], most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in UTF-8, about ``most`` bytes at a time, with the first one's index.

    A longer text forms a chunk of its own; null counts as empty.
    """
    start, size, part = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if part and size + len(data) > most:
            yield start, part
            start, size, part = i, 0, []
        part.append(data)
        size += len(data)
    if part:
        yield start, part


def word_hashes(part: list[bytes], between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and the offsets at which each text's words begin
    (one more than there are texts). ``between`` marks the bytes that separate words."""
    data = np.frombuffer(b"\n".join(part) + b"\n", dtype=np.uint8)
    space = between[data]
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    edges = change if space[0] else np.concatenate([[0], change])
    starts, ends = edges[0::2], edges[1::2]
    lengths = np.fromiter(map(len, part), dtype=np.int64, count=len(part)) + 1
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    offsets = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), offsets
    size = 1 << max(18, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_CODES[data] * up[: len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts]), offsets


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words within a text, and each text's offsets.

    A text with fewer words has one run, of all its words; a text without words has none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    if not bounds[-1]:
        return np.empty(0, dtype=np.uint64), bounds
    text = np.repeat(np.arange(len(counts)), runs)
    first = offsets[:-1][text] + np.arange(bounds[-1]) - bounds[:-1][text]
    total = np.zeros(bounds[-1], dtype=np.uint64)
    last = offsets[1:][text]
    for i in range(width):
        at = first + i
        inside = at < last
        word = np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(i + 1))
        total = mix(total * np.uint64(0xD6E8FEB86659FD93) + word)
    return total, bounds
