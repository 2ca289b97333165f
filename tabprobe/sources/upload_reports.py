"""The profile report of every uploaded data file, all files at once whatever their columns.

A report has the same eight sections as that of a single table. It is computed as one long table
with a row per file, section, column and measure, so files of any layout go through the same few
aggregations, and then folded into one JSON document per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabprobe.functions.nulls import NULL_TOKENS, READER_NA_TOKENS
from tabprobe.operators import profile as P
from tabprobe.operators.quantiles import quantiles
from tabprobe.session import materialize
from tabprobe.sources import delimited as D

SECTIONS = (
    "data_info", "null_percentages", "descriptive_statistics", "correlation_matrix", "skewness", "outlier_summary", "unique_values", "sample_data",
)
KEYS = ["file_id", "column_pos"]
SAMPLE_ROWS = 5


def _present(text: Column) -> Column:
    return F.when(~text.isin(*READER_NA_TOKENS, *NULL_TOKENS), text)


def _entries(df: DataFrame, section: str, numbers: dict[str, Column] | None = None, texts: dict[str, Column] | None = None) -> DataFrame:
    """A row for each measure of each row of ``df``."""
    entry = lambda name, value, text: F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"), text.cast("string").alias("text"))
    rows = [entry(name, c, F.lit(None)) for name, c in (numbers or {}).items()] + [entry(name, F.lit(None), c) for name, c in (texts or {}).items()]
    return df.select("file_id", F.lit(section).alias("section"), F.col("column_pos").cast("int").alias("column_pos"), F.inline(F.array(*rows)))


def correlations(rows: DataFrame, numeric: DataFrame) -> DataFrame:
    """file_id, column_pos, other, r for every ordered pair of a file's ``numeric`` columns, over
    the good ``rows`` where both are present; null if there are fewer than two or one is constant."""
    places = numeric.groupBy("file_id").agg(F.sort_array(F.collect_list("column_pos")).alias("places"))  # bounded by a file's width
    cell = lambda p: F.struct(p.alias("at"), _present(F.element_at("cells", p)).try_cast("double").alias("v"))
    held = rows.join(places, "file_id").select("file_id", F.filter(F.transform("places", cell), lambda c: c["v"].isNotNull()).alias("held"))
    pair = lambda x: F.transform(
        F.filter("held", lambda y: y["at"] >= x["at"]),
        lambda y: F.struct(x["at"].alias("column_pos"), y["at"].alias("other"), x["v"].alias("x"), y["v"].alias("y")),
    )
    sums = held.select("file_id", F.inline(F.flatten(F.transform("held", pair)))).groupBy(*KEYS, "other").agg(
        F.regr_sxx("y", "x").alias("xx"), F.regr_syy("y", "x").alias("yy"), F.regr_sxy("y", "x").alias("xy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
    )
    r = F.when(F.col("column_pos") == F.col("other"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / F.sqrt("xx") / F.sqrt("yy"))))
    found = sums.select(*KEYS, "other", F.when(F.col("varies"), r).alias("r"))
    mirrored = found.where("column_pos < other").select("file_id", F.col("other").alias("column_pos"), F.col("column_pos").alias("other"), "r")
    pairs = places.select("file_id", F.explode("places").alias("column_pos"), "places").select(*KEYS, F.explode("places").alias("other"))
    return pairs.join(found.unionByName(mirrored), [*KEYS, "other"], "left")


def report_entries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """file_id, section, column_pos, measure, value, text: all that the reports of ``files``, split
    into ``lines``, hold.

    Numbers stand in ``value`` and texts in ``text``. A statistic that is undefined keeps its row.
    The number of rows stands at column 0, sample rows under their number.
    """
    profiles = materialize(D.upload_profiles(files, lines))
    rows = D.parse_files(files, lines).where(~F.col("bad"))
    numeric = profiles.where(F.col("dtype").isin("bigint", "double")).select(*KEYS)
    cells = D.cells_with_types(files, lines).where(F.col("dtype").isin("bigint", "double"))
    numbers = materialize(cells.select(*KEYS, _present(F.col("value")).try_cast("double").alias("value")).where("value is not null"))

    quartiles = quantiles(numbers, KEYS, P.QUARTILES).select(*KEYS, *[F.col("q")[i].alias(q) for i, q in enumerate(("q1", "median", "q3"))])
    stats = materialize(P.moments(numbers, ["value"], KEYS).drop("column_name").join(quartiles, KEYS))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    beyond = (F.col("value") < F.col("q1") - reach) | (F.col("value") > F.col("q3") + reach)
    outliers = numbers.join(stats.select(*KEYS, "q1", "q3"), KEYS).groupBy(*KEYS).agg(F.count_if(beyond).alias("outliers"))
    stats = numeric.join(stats, KEYS, "left").join(outliers, KEYS, "left")
    n, count = F.coalesce("n", F.lit(0)), F.coalesce("outliers", F.lit(0))

    first = F.row_number().over(Window.partitionBy("file_id").orderBy("row_num"))
    sample = rows.select("file_id", "row_num", "cells", first.alias("at")).where(F.col("at") <= SAMPLE_ROWS).select(
        "file_id", "row_num", F.posexplode("cells").alias("at", "cell")
    )
    totals = profiles.groupBy("file_id").agg(F.first("total_rows").alias("total_rows")).withColumn("column_pos", F.lit(0))
    parts = [
        _entries(totals, "data_info", {"total_rows": F.col("total_rows")}),
        _entries(profiles, "data_info", {"non_null_count": F.col("non_null")}, {"dtype": F.col("dtype")}),
        _entries(profiles, "null_percentages", {"null_pct": F.col("null_pct")}),
        _entries(stats, "descriptive_statistics", {"n": n} | {c: F.col(c) for c in ("mean", "std", "min", "q1", "median", "q3", "max")}),
        _entries(stats, "skewness", {"skew": F.col("skew")}),
        _entries(stats, "outlier_summary", {
            "q1": F.col("q1"), "q3": F.col("q3"), "iqr": F.col("q3") - F.col("q1"), "outlier_count": count,
            "outlier_ratio": F.when(n > 0, count / n), "mean_val": F.col("mean"), "std_val": F.col("std"), "max_val": F.col("max"),
            "max_z_score": F.when(F.col("std") != 0, (F.col("max") - F.col("mean")) / F.col("std")),
        }),
        _entries(profiles, "unique_values", {"n_unique": F.col("n_unique")}, {"flag": F.col("flag")}),
        correlations(rows, numeric).select(
            "file_id", F.lit("correlation_matrix").alias("section"), "column_pos", F.col("other").cast("string").alias("measure"),
            F.col("r").alias("value"), F.lit(None).cast("string").alias("text"),
        ),
        sample.select(
            "file_id", F.lit("sample_data").alias("section"), (F.col("at") + 1).alias("column_pos"), F.col("row_num").cast("string").alias("measure"),
            F.lit(None).cast("double").alias("value"), _present(F.col("cell")).alias("text"),
        ),
    ]
    entries = parts[0]
    for part in parts[1:]:
        entries = entries.unionByName(part)
    return entries


def _text(value: Column) -> Column:
    """A text as JSON: that of an array which holds only it, without the brackets."""
    array = F.to_json(F.array(value))
    return F.substring(array, F.lit(2), F.length(array) - 2)


def _join(parts: Column, opening: str, closing: str) -> Column:
    return F.concat(F.lit(opening), F.array_join(parts, ","), F.lit(closing))


def report_documents(entries: DataFrame, columns: DataFrame) -> DataFrame:
    """file_id and report, one JSON object per file with all eight sections in order.

    A section is a list with an object per column: its position, its name from ``columns`` (file_id,
    column_pos, column_name) and its measures. Undefined numbers are null.
    """
    number = F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value").cast("string"))
    value = F.when(F.col("text").isNotNull(), _text(F.col("text"))).otherwise(F.coalesce(number, F.lit("null")))
    pairs = entries.select("file_id", "section", "column_pos", "measure", F.concat(_text(F.col("measure")), F.lit(":"), value).alias("pair"))
    measures = pairs.groupBy("file_id", "section", "column_pos").agg(F.sort_array(F.collect_list(F.struct("measure", "pair")))["pair"].alias("pairs"))
    name = F.array(F.concat(F.lit('"column_name":'), _text(F.col("column_name"))))
    place = F.array(F.concat(F.lit('"column_pos":'), F.col("column_pos").cast("string")))
    named = measures.join(columns, KEYS, "left").select(
        "file_id", "section", "column_pos",
        _join(F.concat(place, F.when(F.col("column_name").isNotNull(), name).otherwise(F.array().cast("array<string>")), F.col("pairs")), "{", "}").alias("column"),
    )
    sections = named.groupBy("file_id").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("section") == s, F.struct("column_pos", "column"))))["column"].alias(s) for s in SECTIONS
    ])
    return sections.select("file_id", _join(F.array(*[F.concat(F.lit(f'"{s}":'), _join(F.col(s), "[", "]")) for s in SECTIONS]), "{", "}").alias("report"))
