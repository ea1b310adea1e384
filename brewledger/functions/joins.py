"""Joins against a side that is usually small, with its size checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows and bytes of text up to which a lookup side is shipped to every executor.
# Dimension members and per-file status rows are a few bytes to a few hundred bytes
# each; the second bound catches sides with unusually long names.
DEFAULT_BROADCAST_ROWS = 2_000_000
MOST_BROADCAST_TEXT = 512 * 1024 * 1024


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether `df` has at most `max_rows` rows and MOST_BROADCAST_TEXT bytes of text.

    Both are summed in each task first, so only one row per task is exchanged.
    """
    texts = [F.coalesce(F.octet_length(f"`{name}`"), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    text = sum(texts, F.lit(0)).cast("long")
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(text), F.lit(0))).first()
    return rows <= max_rows and size <= MOST_BROADCAST_TEXT


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`df` with a broadcast hint when its size is proven to be within the bounds.

    Beyond them the DataFrame is returned unhinted, so the join falls back
    to a shuffle join, where adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup_side(df: DataFrame, proven_small: bool = False, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The build side of a lookup join: broadcast when its size is already proven, else checked."""
    return F.broadcast(df) if proven_small else small_side(df, max_rows)
