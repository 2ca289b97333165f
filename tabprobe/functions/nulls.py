"""Placeholder tokens that stand for missing values, and the expressions that null them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Placeholder strings the profile treats as missing; matched on the whole cell, case-sensitively.
NULL_TOKENS = ("Null", "null", "NULL", "unknown", "Unknown", "UNKNOWN", "NaN", "nan", "NAN")

# Missing-value tokens of the delimited-file reader (the common pandas defaults), applied before
# type inference; matched on the whole cell, case-sensitively.
READER_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def clean_column(col: Column, dtype: T.DataType, tokens=NULL_TOKENS) -> Column:
    """Null the placeholder tokens of a string column and the NaN of a floating column."""
    if isinstance(dtype, T.StringType):
        return F.when(~col.isin(*tokens), col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def normalize_nulls(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Turn placeholder tokens and NaN into real nulls, keeping every row, name and type.

    One projection over the input, so it fuses with the scan and whatever follows.
    """
    cols = [
        clean_column(F.col(quote(f.name)), f.dataType, tokens).alias(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def quote(name: str) -> str:
    """Quote a user column name for use in ``F.col`` (names may hold dots or spaces)."""
    return "`" + name.replace("`", "``") + "`"
