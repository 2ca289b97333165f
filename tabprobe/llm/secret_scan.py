"""Find credentials in texts: by their known forms, and by how badly a tokenizer compresses them.

A byte-pair vocabulary learned from prose and code spends one token on several characters of a
word, but nearly one per character on a random string. In strings without spaces, the stretches
that yield few characters per token are reported, also where readable text is joined to them.
Digests and identifiers, which look just as random and are harmless, are left out.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.llm.rows import in_small_batches, packed, unpacked

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: Shortest string that the token test judges, and the characters per token below which it is random.
MIN_LENGTH = 16
MAX_CHARS_PER_TOKEN = 1.9
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_LENGTH)
PART = re.compile(r"[A-Za-z0-9]+")
#: Characters that are encoded at once, so that a very long string takes linear time.
WINDOW = 512
#: Largest vocabulary file that is broadcast.
MAX_VOCABULARY_BYTES = 64 << 20

# Digests (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512, also in base64), UUIDs, and numbers with
# separators
KNOWN = re.compile(
    r"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|(?:sha256|sha384|sha512)-[A-Za-z0-9+/]{43,86}={0,2}"
    r"|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
    r"|[0-9][0-9_=+/-]{7,})(?![A-Za-z0-9])"
)
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={})


def random_stretches(string: str, encoding: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Where ``string`` has at least MIN_LENGTH characters with fewer than MAX_CHARS_PER_TOKEN a token.

    Each part between separators counts by how many characters its tokens fall short of that. A
    stretch lasts while the sum over its parts is positive, and ends where the sum is highest.
    """
    found, start, end, total, best = [], 0, 0, 0.0, 0.0
    for part in PART.finditer(string):
        if not total:
            found.append((start, end))
            start, end, best = part.start(), part.start(), 0.0
        tokens = sum(len(encoding.encode_ordinary(part[0][i : i + WINDOW])) for i in range(0, len(part[0]), WINDOW))
        total = max(0.0, total + MAX_CHARS_PER_TOKEN * tokens - len(part[0]))
        if total > best:
            end, best = part.end(), total
    return [(a, b) for a, b in [*found, (start, end)] if b - a >= MIN_LENGTH]


def find_spans(text: str | None, encoding: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every finding, by start and then by kind as in ``KINDS``.

    Positions count characters, ends are exclusive. Findings of the known forms may overlap one
    another; a random string is reported only where none of them lies.
    """
    text = text or ""
    spans = [(m.start(), m.end(), 0) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), m.end(), 2) for m in HEX_RUN.finditer(text)]
    known = sorted(spans)
    at, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][1])
            at += 1
        if reach <= m.start():
            begin = m.start()
            for harmless in [*KNOWN.finditer(m[0]), None]:
                end = m.start() + harmless.start() if harmless else m.end()
                spans += [(begin + a, begin + b, 3) for a, b in random_stretches(text[begin:end], encoding)]
                begin = m.start() + harmless.end() if harmless else end
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2]))]


def find_secrets(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``: an array of (start, end, kind), empty for a null text.

    ``vocabulary`` is the path of a tiktoken rank file; by default ``byte_bpe_50k.tiktoken`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def scan(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value)
        return pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in find_spans(t, encoding)] for t in texts])

    return unpacked(packed(in_small_batches(docs)), docs.columns, {"secrets": scan(F.col("row").getField(text))})


def joined(spans) -> F.Column:
    """The spans as one string: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: findings of each known form, a digest of where they lie, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter(spans, lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known), 256).alias("base_sha256"),
        joined(spans).alias("spans"), count("random"),
    )
