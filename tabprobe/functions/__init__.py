"""Column expressions shared by the operators: missing-value tokens, cleaning, encoding."""

from tabprobe.functions.nulls import (
    NULL_TOKENS,
    READER_NA_TOKENS,
    clean_column,
    normalize_nulls,
)
from tabprobe.functions.target import encode_target
