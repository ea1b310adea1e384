"""Running totals and row numbers over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 2_000


def cells_for(rows: int, rows_per_cell: int = ROWS_PER_CELL) -> int:
    """Into how many cells to deal `rows` rows, so that a cell's sort stays small."""
    return max(1, -(-rows // rows_per_cell))


def cell_offsets(df: DataFrame, groups: list[str], value: Column) -> DataFrame:
    """Per group and `cell`: the total of `value` over the group's lower cells, as `before`.

    Only one row per group and cell meets in the window, never the rows themselves.
    """
    sums = df.groupBy(*groups, "cell").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*groups, "cell", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("before"))


def running_start(
    df: DataFrame, offsets: DataFrame, groups: list[str], order: list, value: Column, out: str
) -> DataFrame:
    """Add `out`: the total of `value` over all earlier rows of the group.

    Rows of a group are ordered by `cell`, then by `order`.  `offsets` comes
    from cell_offsets over the same rows.  Group columns must not be null.
    The join and the window share one exchange on group and cell, so a group
    that holds most rows is still spread over its cells.
    """
    keys = [*groups, "cell"]
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(offsets, keys)
    start = F.col("before") + F.coalesce(F.sum(value).over(earlier), F.lit(0))
    return joined.withColumn(out, start.cast("long")).drop("before", "cell")
