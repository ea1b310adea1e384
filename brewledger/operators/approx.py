"""Sketch-based estimates: mergeable partial aggregates, so hot groups never gather in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.functions.joins import lookup_side
from brewledger.operators.marts import with_dates
from brewledger.schema import KEY

# log2 of the HLL sketch's bucket count: 2^14 buckets give about 0.8% relative
# standard error, and the sketch counts exactly while it is in its small-set mode.
HLL_LG_K = 14

# Accuracy of the quantile summary; its rank error is at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_daily_transactions(
    fact: DataFrame, dim_date: DataFrame, lg_k: int = HLL_LG_K, proven_small: bool = False
) -> DataFrame:
    """Estimated distinct transactions per day (undated sales as one group) from HLL sketches."""
    return (
        with_dates(fact, dim_date, proven_small)
        .groupBy("sales_date", "is_unknown_date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(KEY, lg_k)).cast(T.LongType()).alias("est_transactions"))
        .orderBy(F.col("sales_date").asc_nulls_last())
    )


def approx_ticket_quantiles(
    fact: DataFrame, dim_item: DataFrame, accuracy: int = QUANTILE_ACCURACY, proven_small: bool = False
) -> DataFrame:
    """Per item member: count of non-NULL totals and approximate median and 90th percentile."""
    items = dim_item.select("item_key", "item_name")
    q = F.percentile_approx("total_spent", [0.5, 0.9], accuracy)
    return (
        fact.filter(F.col("total_spent").isNotNull())
        .join(lookup_side(items, proven_small), "item_key")
        .groupBy("item_key", "item_name")
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("totals"), q.alias("_q"))
        .select(
            "item_key",
            "item_name",
            "totals",
            F.col("_q")[0].cast(T.DoubleType()).alias("p50"),
            F.col("_q")[1].cast(T.DoubleType()).alias("p90"),
        )
    )


def heavy_items(
    fact: DataFrame, dim_item: DataFrame, min_share: float = 0.01, proven_small: bool = False
) -> DataFrame:
    """Item members holding at least `min_share` of fact rows, with their row counts.

    Members are few, so per-member counts come from a partial aggregation that
    leaves one row per member and task before the shuffle; the counts are
    exact, which is within any stated error.
    """
    per_item = fact.groupBy("item_key").agg(F.count(F.lit(1)).alias("_rows"))
    items = dim_item.select("item_key", "item_name")
    total = per_item.agg(F.sum("_rows").alias("_n"))  # one row
    return (
        per_item.join(F.broadcast(total), F.col("_rows") >= F.lit(min_share) * F.col("_n"))
        .join(lookup_side(items, proven_small), "item_key")
        .select("item_key", "item_name", F.col("_rows").cast(T.LongType()).alias("est_rows"))
    )
