"""Distinct sales of any period and location from small stored summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewledger.operators.marts import with_dates
from brewledger.schema import KEY

# 2^14 registers: a standard error of 0.8 %, in at most 16 kB.  Small sets are kept as they are, so counted exactly.
SKETCH_BITS = 14
PERIODS = ("day", "month", "quarter", "year")


def daily_summaries(fact: DataFrame, dim_date: DataFrame, proven_small: bool = False) -> DataFrame:
    """sales_date, location_key and `sales`, a sketch of the transaction_ids of that day and location."""
    dated = with_dates(fact, dim_date, proven_small)
    return dated.groupBy("sales_date", "location_key").agg(F.hll_sketch_agg(KEY, F.lit(SKETCH_BITS)).alias("sales"))


def sales_counts(summaries: DataFrame) -> DataFrame:
    """Estimated distinct sales per day, month, quarter, year and in all, for each location and for all together.

    Sketches are united, so a sale counts once however many days or locations it appears in.
    location_key is null for all locations; undated sales count in the period 'all' only.
    """
    periods = [F.struct(F.lit(p).alias("period_type"), F.trunc("sales_date", p).alias("period_start")) for p in PERIODS[1:]]
    periods += [
        F.struct(F.lit("day").alias("period_type"), F.col("sales_date").alias("period_start")),
        F.struct(F.lit("all").alias("period_type"), F.lit(None).cast("date").alias("period_start")),
    ]
    levels = F.array(F.col("location_key"), F.lit(None).cast("bigint"))
    spread = summaries.select(F.explode(F.array(*periods)).alias("_period"), "location_key", "sales").select(
        "_period.*", F.explode(levels).alias("location_key"), "sales"
    )
    return (
        spread.where((F.col("period_type") == "all") | F.col("period_start").isNotNull())
        .groupBy("period_type", "period_start", "location_key")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sales")).alias("est_transactions"))
    )
