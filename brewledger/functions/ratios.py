"""Ratios of decimal sums, as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL.

    Both sides are cast to double before dividing so that no decimal scale is lost.
    """
    d = denominator.cast(T.DoubleType())
    return F.when(d != 0, numerator.cast(T.DoubleType()) / d)
