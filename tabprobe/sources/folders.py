"""Read a folder of delimited text files by path, whatever each file's delimiter and column order.

One scan finds every file's first line and whether any of its cells spans several lines. Files of
the same layout are then read together. A large file is split among tasks, unless some cell spans
lines: where such a file is cut, nobody could tell text from rows, so one task reads it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprobe.functions.nulls import READER_NA_TOKENS
from tabprobe.sources.delimited import DELIMITERS, split_cells, strip_bom

PROBLEMS = "path string, reason string, line string"


@dataclass(frozen=True)
class Loaded:
    """``rows`` has the column ``path`` and those asked for; ``problems`` (path, reason, line) the
    files that can't be read, and the lines of others that don't fit their header. Paths are written
    as URLs."""

    rows: DataFrame
    problems: DataFrame


def file_layouts(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """path, delimiter, header, spans_lines and error of every file in ``folder`` that isn't empty.

    The delimiter is the one that splits the first line into most of the known ``columns``; of
    several, the first of comma, semicolon, tab and pipe.
    """
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), "value"
    )
    odd_quotes = F.char_length(F.regexp_replace("value", '[^"]', "")) % 2 == 1
    # a task reads a part of a file in order, so the first line is the first one of the first part
    files = lines.groupBy("path").agg(F.min_by("value", F.struct("start", "at")).alias("first"), F.bool_or(odd_quotes).alias("spans_lines"))
    named = files
    for i, delimiter in enumerate(DELIMITERS):
        named = named.withColumn(f"_{i}", split_cells(strip_bom(F.col("first")), F.lit(delimiter)))
    known = F.array(*map(F.lit, columns))
    fits = [F.struct(F.size(F.array_intersect(f"_{i}", known)).alias("n"), F.lit(-i).alias("order"), F.lit(d).alias("delimiter"), F.col(f"_{i}").alias("header")) for i, d in enumerate(DELIMITERS)]
    best = named.select("path", "spans_lines", F.greatest(*fits).alias("best"))
    return best.select(
        "path", "best.delimiter", "best.header", "spans_lines",
        F.when(F.col("best.n") == 0, "its first line names none of the columns")
        .when(F.size(F.array_distinct("best.header")) < F.size("best.header"), "its first line names a column twice").alias("error"),
    )


def _typed(text: Column, kind: T.DataType) -> Column:
    present = F.when(~text.isin(*READER_NA_TOKENS), text)
    value = present.try_cast(kind)
    return F.nullif(value, F.lit(float("nan")).cast(kind)) if isinstance(kind, (T.DoubleType, T.FloatType)) else value


def read_folder(spark: SparkSession, folder: str, schema: T.StructType | str) -> Loaded:
    """The rows of all files in ``folder`` with the columns and types of ``schema``.

    Cells may be quoted, with inner quotes doubled, and then hold delimiters and line ends. Texts
    are kept as they are. Missing-value tokens, NaN and cells that aren't of their column's type
    become null, and so does a column that a file lacks; columns that ``schema`` lacks are left out.
    """
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    layouts = file_layouts(spark, folder, [f.name for f in fields]).collect()  # a row per file, like any listing of the folder
    listed = {re.sub("^file:/+", "file:/", path) for path in spark.read.text(folder).inputFiles()}
    empty = listed.difference(re.sub("^file:/+", "file:/", row["path"]) for row in layouts)
    groups: dict[tuple, list[str]] = {}
    for row in layouts:
        if row["error"] is None:
            groups.setdefault((row["delimiter"], tuple(row["header"]), row["spans_lines"]), []).append(row["path"])
    rows = spark.createDataFrame([], T.StructType([T.StructField("path", T.StringType()), *fields]))
    problems = spark.createDataFrame([(row["path"], row["error"], None) for row in layouts if row["error"]] + [(path, "it is empty", None) for path in empty], PROBLEMS)
    for (delimiter, header, spans_lines), paths in groups.items():
        cells = [f"_{i}" for i in range(len(header))]
        read = spark.read.csv(
            [unquote(path) for path in paths], schema=", ".join(f"{c} string" for c in [*cells, "_misfit"]), sep=delimiter, header=True, multiLine=spans_lines, quote='"',
            escape='"', columnNameOfCorruptRecord="_misfit", maxCharsPerColumn=-1, maxColumns=max(20480, 2 * len(header)),
        ).select(F.col("_metadata.file_path").alias("path"), *cells, "_misfit")
        # always true, but reads every cell: without that, Spark doesn't find all misfits
        read = read.where(F.length(F.concat_ws("", *cells)) >= 0)
        at = {name: F.col(cell) for name, cell in zip(header, cells)}
        values = [_typed(at[f.name], f.dataType) if f.name in at else F.lit(None).cast(f.dataType) for f in fields]
        rows = rows.unionByName(read.where("_misfit is null").select("path", *[v.alias(f.name) for v, f in zip(values, fields)]))
        misfits = read.where("_misfit is not null").select("path", F.lit("the line doesn't fit the header").alias("reason"), F.col("_misfit").alias("line"))
        problems = problems.unionByName(misfits)
    return Loaded(rows, problems)
