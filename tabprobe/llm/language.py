"""Language identification with a multinomial naive Bayes model over hashed character n-grams.

Training adds up, per language, how often each hash bucket of the 1- to 3-character n-grams
occurs. The result is one matrix of log-probabilities, ``buckets`` rows by one column per
language, whose size doesn't depend on the corpus; it is broadcast, and texts are scored in
numpy, one sparse batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.llm.rows import in_small_batches, packed, unpacked

BUCKETS = 1 << 14
#: Languages the model may tell apart: with BUCKETS it bounds the broadcast at 64 MB.
MAX_LANGUAGES = 1000
UNDETERMINED = "und"
CHUNK_CHARS = 1 << 18


def _pieces(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text index of every n-gram, a bounded number of characters at a time.

    Long texts are cut into pieces, whose n-grams all count towards their text.
    """
    size, parts, owners = 0, [], []

    def flush():
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), dtype=np.uint32)
        owner = np.repeat(np.array(owners), [len(p) for p in parts])
        one = codes * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + one[1:]
        three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE35) + one[2:]
        # n-grams that run over the end of a text belong to none
        inside2, inside3 = owner[:-1] == owner[1:], owner[:-2] == owner[2:]
        grams = np.concatenate([one, two[inside2], three[inside3]])
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        return (grams >> np.uint32(18)).astype(np.int64), np.concatenate([owner, owner[:-1][inside2], owner[:-2][inside3]])

    for i, text in enumerate(texts):
        text = text.lower() if isinstance(text, str) else ""
        for start in range(0, len(text), CHUNK_CHARS):
            piece = text[start : start + CHUNK_CHARS]
            parts.append(piece)
            owners.append(i)
            size += len(piece)
            if size >= CHUNK_CHARS:
                yield flush()
                size, parts, owners = 0, [], []
    if parts:
        yield flush()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names, codes = np.unique(batch["lang"].to_numpy(dtype=object).astype(str), return_inverse=True)
        total = np.zeros((len(names), BUCKETS), dtype=np.int64)
        for grams, owner in _pieces(batch["text"].tolist()):
            total += np.bincount(codes[owner] * BUCKETS + grams, minlength=total.size).reshape(total.shape)
        for name, row in zip(names, total):
            counts[name] = counts.get(name, 0) + row
    for name, row in counts.items():
        seen = np.flatnonzero(row)
        yield pd.DataFrame({"lang": name, "bucket": seen.astype(np.int32), "n": row[seen]})


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # BUCKETS x languages


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled`` (text, lang); rows with a null in either are ignored.

    Every language weighs the same beforehand, so a rare one isn't suppressed.
    """
    rows = (
        in_small_batches(labelled).select("text", "lang").where("text is not null and lang is not null")
        .mapInPandas(_count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    found = rows.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("counts"))
    top = found.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(top) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; is lang a language column?")
    counts = np.full((BUCKETS, len(top)), 0.5)
    for j, row in enumerate(top):
        pairs = np.array([(c["bucket"], c["n"]) for c in row["counts"]], dtype=np.int64).reshape(-1, 2)
        counts[pairs[:, 0], j] += pairs[:, 1]
    return LanguageModel([r["lang"] for r in top], np.log(counts / counts.sum(axis=0)).astype(np.float32))


def score_texts(texts: Sequence[str | None], model: LanguageModel) -> pd.DataFrame:
    """The likeliest language of each text and its posterior probability.

    Neighbouring n-grams overlap and aren't independent, so the sum of their log-probabilities
    is divided by three, the number of n-grams that begin at each character.
    """
    if not model.languages:
        return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))})
    sums = np.zeros((len(texts), len(model.languages)))
    for grams, owner in _pieces(texts):
        first = int(owner.min())
        rows = int(owner.max()) - first + 1
        for j in range(sums.shape[1]):
            sums[first : first + rows, j] += np.bincount(owner - first, weights=model.log_probs[grams, j], minlength=rows) / 3
    scaled = np.exp(sums - sums.max(axis=1, keepdims=True))
    lettered = np.array([isinstance(t, str) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
    names = np.array(model.languages, dtype=object)[sums.argmax(axis=1)]
    return pd.DataFrame({
        "lang_pred": np.where(lettered, names, UNDETERMINED),
        "score": np.where(lettered, 1 / scaled.sum(axis=1), 0.0),
    })


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``, which replace any so named.

    A null text and a text without a letter are ``und`` with score 0; so is every text if the
    model has seen no language. Of equally likely languages the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return score_texts(texts.tolist(), shared.value)

    rows = packed(in_small_batches(docs)).withColumn("guess", predict(F.col("row").getField(text)))
    return unpacked(rows, docs.columns, {"lang_pred": F.col("guess.lang_pred"), "score": F.col("guess.score")})


def held_out(doc_id, folds: int):
    """True for the documents kept out of training: those whose id hashes to fold 0."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, from a model that has seen four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id"), 5).alias("held_out"))
    model = train(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
