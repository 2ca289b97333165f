"""Weight documents so that the domains of a corpus reach target shares of its tokens.

A document needn't belong to one domain. A classifier learned from labelled documents gives each
one its probability of every domain. Nonnegative document rates are then fitted so that the
expected tokens of each domain come as near to the targets as they can, by least squares. Errors
count relative to a domain's own tokens, so a rare domain is fitted as well as a common one. The
fit is a projected gradient descent with momentum: each step adds up the domains' tokens over
all documents, and only those few sums come back. A document's rate follows from the history of
these sums, so no state is kept between steps and a lost executor costs nothing but its share.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.llm.rows import in_small_batches, packed, unpacked
from tabprobe.llm.words import PUNCTUATION, SPACES, chunks, word_hashes
from tabprobe.session import stored

#: Shares of the tokens that each domain of documents should have.
TARGETS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}
#: Words are hashed to two to this power of features. A feature counts if at least this share of
#: some domain's texts has it, and so many times the share of all other texts. Words that only a group
#: of copies shares, or that are a little more common in one domain, would add up to noise.
FEATURE_BITS = 17
MIN_SHARE = 0.05
MIN_LIFT = 3.0
MAX_STEPS = 40
#: Largest difference from a target, as a share of the domain's own tokens, at which the fit ends; also
#: if a step changes a tenth of it.
TOLERANCE = 1e-3


def rates_after(shares: np.ndarray, history: list[np.ndarray], step: float) -> tuple[np.ndarray, np.ndarray]:
    """Document rates after the recorded gradients, and the point at which the next is taken."""
    rate = point = np.ones(len(shares))
    for turn, gradient in enumerate(history):
        moved = np.maximum(0.0, point - step * (shares @ gradient))
        point = np.maximum(0.0, moved + turn / (turn + 3) * (moved - rate))
        rate = moved
    return rate, point


def _features(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text as (text, feature): its words, with and without the
    punctuation at them."""
    pairs = []
    for between in (SPACES, PUNCTUATION):
        hashes, offsets = word_hashes(part, between)
        pairs.append(np.repeat(np.arange(len(part)), np.diff(offsets)) << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    found = np.unique(np.concatenate(pairs))
    return found >> FEATURE_BITS, found & ((1 << FEATURE_BITS) - 1)


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes on whether a text has each of the features that tell domains apart."""

    domains: list[str]
    base: np.ndarray  # log-probability of each domain for a text without any feature
    gains: np.ndarray  # what each feature adds to it

    def memberships(self, texts: Sequence[str | None]) -> np.ndarray:
        sums = np.tile(self.base, (len(texts), 1))
        for start, part in chunks(texts):
            text, feature = _features(part)
            for j in range(len(self.base)):
                sums[start : start + len(part), j] += np.bincount(text, self.gains[feature, j], minlength=len(part))
        likely = np.exp(sums - sums.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)


def learn_domains(labelled: DataFrame) -> DomainModel:
    """Learn from all of ``labelled`` (text, domain). Without rows there is one nameless domain."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for domain, rows in batch.groupby("domain"):
                total = totals.setdefault(domain, np.zeros((1 << FEATURE_BITS) + 1, dtype=np.int64))
                total[-1] += len(rows)
                for _, part in chunks(rows["text"].tolist()):
                    total[:-1] += np.bincount(_features(part)[1], minlength=1 << FEATURE_BITS)
        for domain, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"domain": domain, "feature": seen, "n": total[seen]})

    counts = in_small_batches(labelled).select("text", "domain").mapInPandas(count, "domain string, feature int, n long")
    counts = counts.groupBy("domain", "feature").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    domains = sorted(counts["domain"].unique())
    if not domains:
        return DomainModel([""], np.zeros(1), np.zeros((1 << FEATURE_BITS, 1)))
    held = np.zeros(((1 << FEATURE_BITS) + 1, len(domains)))
    held[counts["feature"], np.searchsorted(domains, counts["domain"])] = counts["n"]
    held, texts = held[:-1], held[-1]
    smoothed = (held + 0.5) / (texts + 1)
    elsewhere = (held.sum(axis=1, keepdims=True) - held + 0.5) / (texts.sum() - texts + 1)
    # two standard errors less, so that words which few labelled texts share by chance don't count
    surely = (held - 2 * np.sqrt(held)) / (texts + 1)
    telling = ((smoothed >= MIN_SHARE) & (surely >= MIN_LIFT * elsewhere)).any(axis=1)
    share = np.where(telling[:, None], smoothed, 0.5)
    base = np.log(texts / texts.sum()) + np.log(1 - share[telling]).sum(axis=0)
    return DomainModel(domains, base, np.log(share / (1 - share)))


def with_memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """The packed ``row`` of ``docs``, ``n_tokens`` (words) and ``membership``, its probability of
    each domain."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n_tokens long, membership array<double>")
    def classify(texts: pd.Series) -> pd.DataFrame:
        words = [len(t.encode("utf-8", "replace").split()) if isinstance(t, str) else 0 for t in texts]
        return pd.DataFrame({"n_tokens": words, "membership": list(sent.value.memberships(texts.tolist()))})

    return packed(in_small_batches(docs)).withColumn("found", classify("row.text")).select("row", "found.*")


def fit_rates(members: DataFrame, targets: np.ndarray, max_steps: int = MAX_STEPS, tolerance: float = TOLERANCE) -> tuple[list[np.ndarray], float]:
    """The gradients and step size that lead to the rates for ``members`` (n_tokens, membership)."""
    width = len(targets)
    spark = members.sparkSession

    def totals(history: list[np.ndarray], step: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected tokens by domain at the present point and at the present rates, the curvature
        (at the first step only) and all tokens."""
        sent = spark.sparkContext.broadcast(history)

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(2 * width + width * width + 1)
            for batch in batches:
                shares = np.array(batch["membership"].tolist()).reshape(-1, width)
                tokens = batch["n_tokens"].to_numpy().astype(float)
                rate, point = rates_after(shares, sent.value, step)
                curve = np.einsum("i,ij,ik->jk", tokens, shares, shares).ravel() if not sent.value else np.zeros(width * width)
                total += np.concatenate([(tokens * point) @ shares, (tokens * rate) @ shares, curve, [tokens.sum()]])
            yield pd.DataFrame({"at": np.arange(len(total)), "v": total})

        rows = members.select("n_tokens", "membership").mapInPandas(add, "at int, v double").groupBy("at").agg(F.sum("v").alias("v")).collect()
        found = np.zeros(2 * width + width * width + 1)
        for row in rows:
            found[row["at"]] = row["v"]
        return found[:width], found[width : 2 * width], found[2 * width : -1].reshape(width, width), found[-1]

    history: list[np.ndarray] = []
    point, _, curve, tokens = totals(history, 0.0)
    if not tokens:
        return history, 0.0
    own = np.where(point > 0, point / tokens, 1.0)
    step = 1 / float(np.linalg.eigvalsh(curve / tokens / np.sqrt(np.outer(own, own)))[-1])
    before = np.full(width, np.inf)
    while len(history) < max_steps:
        history.append((point / tokens - targets) / own)
        point, reached, _, _ = totals(history, step)
        # the targets are met, or can't be met any better
        if min(np.abs((reached / tokens - targets) / own).max(), 10 * np.abs((reached - before) / own).max() / tokens) < tolerance:
            break
        before = reached
    return history, step


def mix_documents(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """``docs`` with ``domain`` (the likeliest), ``n_tokens``, ``rate`` and ``copies``.

    ``labels`` has doc_id and domain; a null domain and domains without a target are ignored.
    ``rate`` is how often a document should be used for the domains' expected tokens to match
    ``targets``, shares of the corpus's tokens; ``copies`` is a whole number with that mean,
    fixed by doc_id. Without any labelled document every rate is 1 and the domain is null.
    """
    # a merge join at every size: labels grow with the corpus, so sending them out whole wouldn't last
    known = labels.select("doc_id", "domain").where(F.col("domain").isin(*targets)).hint("merge")
    labelled = docs.select("doc_id", "text").join(known, "doc_id")
    model = learn_domains(labelled)
    members = stored(with_memberships(docs, model), "memberships")
    wanted = np.array([targets.get(name, 1.0) for name in model.domains])
    # every step reads these two columns, so they get a small table of their own
    history, step = fit_rates(stored(members.select("n_tokens", "membership"), "shares"), wanted)
    sent = docs.sparkSession.sparkContext.broadcast(history)

    @F.pandas_udf("double")
    def rate(membership: pd.Series) -> pd.Series:
        return pd.Series(rates_after(np.array(membership.tolist()).reshape(len(membership), -1), sent.value, step)[0])

    likeliest = F.array_position("membership", F.array_max("membership")).cast("int")
    domain = F.nullif(F.element_at(F.array(*map(F.lit, model.domains)), likeliest), F.lit(""))
    part = F.pmod(F.xxhash64("row.doc_id"), F.lit(1 << 32)) / float(1 << 32)
    rated = members.withColumn("rate", rate("membership"))
    return unpacked(rated, docs.columns, {
        "domain": domain, "n_tokens": F.col("n_tokens"), "rate": F.col("rate"),
        "copies": F.floor(F.col("rate") + part).cast("int"),
    })


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain): toxic, poor or good, from the judgements quality and toxic."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def mix_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text reach their shares."""
    docs, labels = read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels")
    return mix_documents(docs, label_domains(labels)).select("doc_id", "domain", "n_tokens", "rate", "copies")
