"""Dense sequence numbers over a sort order without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Rows up to which numbering runs in one task: a sort of this many short names fits
# comfortably in one executor's memory.
SINGLE_TASK_ROWS = 1_000_000


def rank_distinct(
    df: DataFrame,
    order_column: str,
    out_column: str,
    single_task_rows: int = SINGLE_TASK_ROWS,
    rows: int | None = None,
) -> DataFrame:
    """Number distinct values 1.. in ascending order, choosing the plan by the proven size.

    When `df` has at most `single_task_rows` rows, one ordered window numbers
    them in a single task; beyond that bound the distributed numbering below
    is used.  Callers pass a materialised `df`, so the count is cheap, or
    the row count `rows` when they already know it.
    """
    if rows is None:
        rows = df.count()
    if rows <= single_task_rows:
        return df.withColumn(out_column, F.row_number().over(Window.orderBy(order_column)).cast(T.LongType()))
    return number_in_order(df, order_column, out_column)


def _ranged(df: DataFrame, order_column: str) -> DataFrame:
    """`df` range-partitioned on `order_column`, with each row's partition number stored as `_part`.

    The rows are written once with their number.  Asking for the number again in
    another branch of a plan could give other numbers, as adaptive execution
    merges partitions differently for different columns.
    """
    return df.repartitionByRange(order_column).withColumn("_part", F.spark_partition_id()).checkpoint()


def number_in_order(df: DataFrame, order_column: str, out_column: str) -> DataFrame:
    """Add `out_column`: the 1-based position of each row in ascending `order_column` order.

    Values of `order_column` must be distinct and non-null.  Rows are
    range-partitioned on the order column and numbered inside each partition;
    a prefix sum over the per-partition counts (one row per partition) turns
    the local numbers into global ones.  Unlike an unpartitioned window, no
    single task has to hold every row.
    """
    ranged = _ranged(df, order_column)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_column))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    )
    # One offset row per partition.
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out_column, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast(T.LongType()))
        .drop("_part", "_local", "_offset")
    )


def min_of_later(df: DataFrame, order_column: str, value_column: str, out_column: str) -> DataFrame:
    """Add `out_column`: the minimum of `value_column` over rows with a greater `order_column`.

    Values of `order_column` must be distinct.  Rows are range-partitioned on
    the order column; each partition's minimum (one row per partition) gives
    the minimum over all later partitions, and a running minimum from the
    partition's end gives that over its own later rows.  NULL when no row is later.
    """
    ranged = _ranged(df, order_column)
    from_end = Window.partitionBy("_part").orderBy(F.col(order_column).desc())
    inside = ranged.withColumn(
        "_inside", F.min(value_column).over(from_end.rowsBetween(Window.unboundedPreceding, -1))
    )
    per_part = ranged.groupBy("_part").agg(F.min(value_column).alias("_part_min"))
    later_parts = per_part.select(
        "_part",
        F.min("_part_min")
        .over(Window.orderBy(F.col("_part").desc()).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_after"),
    )
    # One row per partition.
    return (
        inside.join(F.broadcast(later_parts), "_part")
        .withColumn(out_column, F.least("_inside", "_after"))
        .drop("_part", "_inside", "_after")
    )
