"""Data dictionaries shared with uploads, as one catalog of field descriptions.

A dictionary is a JSON object from field to description, a JSON list of
``{field, description}`` objects, or tab-separated text with an optional
``Field``/``Description`` header. JSON is decoded by the standard library in an
Arrow-batched UDF (key order and repeated keys are kept); text is split on the JVM.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprobe.operators.messages import is_dataset_file, is_dictionary_file
from tabprobe.session import materialize

ENTRIES = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("description", T.StringType())]))

#: Layouts, and glossaries, that one task compares.
BLOCK = 4096
NAMES_AT_ONCE = 512


def _as_text(v) -> str:
    return v if isinstance(v, str) else json.dumps(v, ensure_ascii=False)


def json_entries(text):
    """Entries of a JSON dictionary, or None when the text is not a JSON object or list."""
    if text is None:
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=lambda kv: ("__pairs__", kv))
    except (ValueError, RecursionError):
        return None

    def unwrap(o):
        if isinstance(o, tuple) and len(o) == 2 and o[0] == "__pairs__":
            return dict(o[1]), o[1]
        return None, None

    as_dict, kv = unwrap(pairs)
    if kv is not None:
        return [{"field": k, "description": _as_text(_plain(v))} for k, v in kv]
    if isinstance(pairs, list):
        out = []
        for el in pairs:
            d, _ = unwrap(el)
            if d is not None and "field" in d and "description" in d:
                out.append({"field": _as_text(_plain(d["field"])), "description": _as_text(_plain(d["description"]))})
        return out
    return None


def _plain(v):
    """Undo the pair wrapping of nested objects, for their JSON text."""
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "__pairs__":
        return {k: _plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


@F.pandas_udf(ENTRIES)
def parse_json_entries(texts: pd.Series) -> pd.Series:
    return pd.Series([json_entries(t) for t in texts])


def dictionary_files(files: DataFrame) -> DataFrame:
    """Fetched files that are dictionaries: not datasets, typed or named json or txt."""
    f = F.struct("name", "filetype")
    return files.where(F.col("content").isNotNull() & ~is_dataset_file(f) & is_dictionary_file(f))


def read_dictionaries(files: DataFrame) -> DataFrame:
    """file_id, entry_pos, field, description: one row per dictionary entry, in file order."""
    d = dictionary_files(files).select("file_id", "content", parse_json_entries(F.col("content")).alias("_j"))
    lines = F.split(F.col("content"), r"\r?\n")
    tab_lines = F.filter(lines, lambda l: F.instr(l, "\t") > 0)
    text_entries = F.transform(
        tab_lines,
        lambda l: F.struct(
            F.btrim(F.substring_index(l, "\t", 1), F.lit(" ")).alias("field"),
            F.btrim(F.substring(l, F.instr(l, "\t") + 1, 1 << 30), F.lit(" ")).alias("description"),
        ),
    )
    first_is_header = F.coalesce(F.try_element_at(lines, F.lit(1)), F.lit("")).contains("\t") & (
        F.btrim(F.substring_index(F.try_element_at(lines, F.lit(1)), "\t", 1), F.lit(" ")) == "Field"
    )
    text_entries = F.when(first_is_header, F.slice(text_entries, 2, 1 << 30)).otherwise(text_entries)
    entries = F.coalesce(F.col("_j"), text_entries)
    return d.select("file_id", F.posexplode(entries).alias("p", "e")).select(
        "file_id", (F.col("p") + 1).cast("int").alias("entry_pos"), F.col("e.field").alias("field"), F.col("e.description").alias("description")
    )


def label_columns(pairs: DataFrame, columns: DataFrame, entries: DataFrame) -> DataFrame:
    """message_id, dataset_file_id, column_pos, column_name, label, from_dictionary.

    ``pairs`` holds message_id, dataset_file_id, dictionary_file_id; ``columns`` the
    dataset columns (file_id, column_pos, column_name); ``entries`` the dictionary
    entries. The label is the description of the first entry whose field equals the
    column name exactly, else the column name.
    """
    first = entries.groupBy("file_id", "field").agg(F.min_by("description", "entry_pos").alias("_desc"))
    cols = pairs.join(columns.withColumnRenamed("file_id", "dataset_file_id"), "dataset_file_id")
    j = cols.join(
        first.select(F.col("file_id").alias("dictionary_file_id"), F.col("field").alias("column_name"), "_desc"),
        ["dictionary_file_id", "column_name"],
        "left",
    )
    return j.select(
        "message_id", "dataset_file_id", "column_pos", "column_name",
        F.coalesce(F.col("_desc"), F.col("column_name")).alias("label"),
        F.col("_desc").isNotNull().alias("from_dictionary"),
    )


def _members(lists: pd.Series, place: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each name of ``lists`` that has a place."""
    found = [(row, place[name]) for row, names in enumerate(lists) for name in names if name in place]
    return tuple(np.array(found, dtype=np.int64).reshape(-1, 2).T)


def _best_of_block(layouts: pd.DataFrame, glossaries: pd.DataFrame) -> pd.DataFrame:
    """layout, n_described, fewer, dictionary_file_id: for each layout of a block the best of a block of glossaries.

    Shared names are counted by matrix products, some hundred names at a time.
    """
    if layouts.empty or glossaries.empty:
        return pd.DataFrame({"layout": [], "n_described": [], "fewer": [], "dictionary_file_id": []})
    glossaries = glossaries.assign(n_fields=glossaries["fields"].map(len)).sort_values(["n_fields", "dictionary_file_id"], ascending=[True, False], ignore_index=True)
    place = {name: i for i, name in enumerate({n for names in layouts["names"] for n in names} & {n for names in glossaries["fields"] for n in names})}
    sides = [_members(layouts["names"], place), _members(glossaries["fields"], place)]
    shared = np.zeros((len(layouts), len(glossaries)), dtype=np.float32)
    for start in range(0, len(place), NAMES_AT_ONCE):
        held = []
        for (row, column), size in zip(sides, shared.shape):
            now = (column >= start) & (column < start + NAMES_AT_ONCE)
            matrix = np.zeros((size, NAMES_AT_ONCE), dtype=np.float32)
            matrix[row[now], column[now] - start] = 1
            held.append(matrix)
        shared += held[0] @ held[1].T
    best = shared.argmax(axis=1)  # the first of equals, which are in order of preference
    chosen = glossaries.iloc[best]
    found = pd.DataFrame({
        "layout": layouts["layout"].to_numpy(), "n_described": shared[np.arange(len(layouts)), best].astype(np.int32),
        "fewer": -chosen["n_fields"].to_numpy(), "dictionary_file_id": chosen["dictionary_file_id"].to_numpy(),
    })
    return found[found["n_described"] > 0]


def match_dictionaries(datasets: DataFrame, columns: DataFrame, entries: DataFrame) -> DataFrame:
    """``datasets`` (with dataset_file_id) with dictionary_file_id, n_columns and n_described.

    The match is the dictionary whose fields include the most of the dataset's distinct column
    names; ties go to the one with fewer distinct fields, then to the larger file_id. Without any
    described column it is null. Datasets without columns are left out.

    Files with the same names are compared once: most uploads repeat a few layouts. Every block of
    layouts meets every block of glossaries in a task of its own, which keeps one row per layout.
    """
    layouts = columns.groupBy(F.col("file_id").alias("dataset_file_id")).agg(F.array_sort(F.collect_set("column_name")).alias("names"))
    wanted = materialize(layouts.join(datasets, "dataset_file_id"))
    glossaries = materialize(
        entries.groupBy("file_id").agg(F.array_sort(F.collect_set("field")).alias("fields")).groupBy("fields").agg(F.max("file_id").alias("dictionary_file_id"))
    )
    distinct = materialize(wanted.groupBy("names").agg(F.min("dataset_file_id").alias("layout")))
    across, down = (df.count() // BLOCK + 1 for df in (distinct, glossaries))
    block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = distinct.select("layout", "names", block("layout", across).alias("i"), every(down).alias("j"))
    right = glossaries.select("dictionary_file_id", "fields", block("dictionary_file_id", down).alias("j"), every(across).alias("i"))
    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInPandas(
        _best_of_block, "layout long, n_described int, fewer int, dictionary_file_id long"
    )
    best = found.groupBy("layout").agg(F.max(F.struct("n_described", "fewer", "dictionary_file_id")).alias("best"))
    return wanted.join(distinct.join(best, "layout"), "names", "left").select(
        *datasets.columns, F.col("best.dictionary_file_id").alias("dictionary_file_id"),
        F.size("names").alias("n_columns"), F.coalesce("best.n_described", F.lit(0)).alias("n_described"),
    )
