"""Rounding of reported statistics to two decimals, half to even after scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """x scaled by 100, rounded half to even, scaled back; -0.0 becomes 0.0.

    Matches the usual NumPy rounding of reported statistics: 0.125 -> 0.12, 1.015 -> 1.01.
    """
    return F.rint(x * 100) / 100 + F.lit(0.0)
