"""Decide by its URL whether a page belongs in a corpus.

Written rules for hosts and paths come first. For all other pages, rules are mined from pages
whose documents have been judged: FP-growth finds combinations of URL tokens that occur often
enough and mostly on bad pages. Such a rule blocks every page whose URL has all of its tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.llm.rows import packed, unpacked

#: (verdict, host, path): a rule holds for the host and its subdomains, below the path.
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Shares of the judged pages that have a combination of tokens, and of those that are bad.
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.8
#: More mined rules than this aren't sent to the executors.
MAX_RULES = 100_000
BAD = "(bad)"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path`` of its url; both are empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def site_rule(rules: Sequence[tuple[str, str, str]] = SITE_RULES):
    """The longest rule that fits host and path, as (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens():
    """The distinct tokens of a URL: each suffix of its host, the host's words, the parts of its
    path and its query's names. Numbers are left out, as they tell pages apart, not kinds."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    words = F.transform(F.split("host", r"[.-]"), lambda w: F.concat(F.lit("word:"), w))
    parts = F.transform(F.split("path", "/"), lambda p: F.concat(F.lit("path:"), F.regexp_replace(p, r"\d+", "")))
    names = F.transform(F.regexp_extract_all(F.coalesce("url", F.lit("")), F.lit(r"[?&]([^=&#]+)")), lambda n: F.concat(F.lit("query:"), n))
    return F.filter(F.array_distinct(F.concat(suffixes, words, parts, names)), lambda t: ~t.endswith(":"))


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[frozenset[str]]:
    """Token combinations that mark bad pages, from ``judged`` (url, host, path, bad).

    Rows with a null verdict are ignored. A rule that needs more tokens than another to reach
    the same pages is dropped.
    """
    baskets = judged.where("bad is not null").select(
        F.when(F.col("bad"), F.array_append(url_tokens(), F.lit(BAD))).otherwise(url_tokens()).alias("items")
    )
    if baskets.isEmpty():
        return []
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select("antecedent").limit(MAX_RULES + 1).collect()
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules; raise min_support")
    kept: set[frozenset[str]] = set()
    for rule in sorted((frozenset(r["antecedent"]) for r in rules), key=len):
        if not any(rule - {token} in kept for token in rule):
            kept.add(rule)
    return sorted(kept, key=sorted)


def matches_rule(spark: SparkSession, rules: Sequence[frozenset[str]]):
    """A function of the token array: does any rule have all of its tokens there?

    Rules are looked up by one of their tokens, the one that the fewest rules share.
    """
    shared = pd.Series([t for rule in rules for t in rule], dtype=object).value_counts().to_dict()
    index: dict[str, list[frozenset[str]]] = {}
    for rule in rules:
        index.setdefault(min(rule, key=lambda t: (shared[t], t)), []).append(rule)
    sent = spark.sparkContext.broadcast(index)

    @F.pandas_udf("boolean")
    def match(tokens: pd.Series) -> pd.Series:
        found = sent.value
        return pd.Series([any(rule <= have for t in have for rule in found.get(t, ())) for have in map(set, tokens)], dtype=bool)

    return match


def judge_pages(pages: DataFrame, judged: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES) -> DataFrame:
    """``pages`` with host, path, the written ``rule`` that fits (else null) and the ``verdict``,
    allow or block. ``judged`` has url and bad. A null url fits no rule and is allowed."""
    match = matches_rule(pages.sparkSession, mine_rules(with_host_and_path(judged)))
    rows = with_host_and_path(packed(pages).withColumn("url", F.col("row.url")))
    rows = rows.withColumn("written", site_rule(rules)).withColumn("mined", match(url_tokens()))
    return unpacked(rows, pages.columns, {
        "host": F.col("host"), "path": F.col("path"), "rule": F.col("written.rule"),
        "verdict": F.coalesce("written.verdict", F.when(F.col("mined"), "block").otherwise("allow")),
    })


def judge_stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page. Pages are judged by the labels of their documents: the first
    number in a page's path is a doc_id, and low quality or toxicity makes a page bad."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.regexp_extract("path", r"/(\d+)", 1).try_cast("long")
    judged = with_host_and_path(pages).withColumn("doc_id", number).join(labels, "doc_id").select("url", "bad")
    return judge_pages(pages, judged).select("page_id", "host", "path", "rule", "verdict")
