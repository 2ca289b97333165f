"""Encoding a target column as 1, 0 or null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_target(col: Column, positive: str = "yes", negative: str = "no") -> Column:
    """1 for exactly ``positive``, 0 for exactly ``negative``, null for anything else."""
    return (
        F.when(col == F.lit(positive), F.lit(1))
        .when(col == F.lit(negative), F.lit(0))
        .cast("int")
    )
