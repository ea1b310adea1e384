"""Dealing rows out by key into partitions whose size does not grow with the table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Rows that a task sorts or groups at once; with keys and a few short columns they take some tens of MB.
ROWS_PER_TASK = 250_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Into how many partitions to deal `rows` rows: the session's shuffle partitions, or more where these would grow too large."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_TASK))


def dealt_by(df: DataFrame, *columns: str, rows: int) -> DataFrame:
    """`df` of about `rows` rows, hash-partitioned by `columns` into partitions of about ROWS_PER_TASK rows.

    Left to itself, adaptive execution merges partitions by their compressed size, which for short
    keys lets millions of them meet in one task's memory.
    """
    return df.repartition(partitions_for(df.sparkSession, rows), *columns)
