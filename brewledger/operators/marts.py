"""Daily sales marts over the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.functions.joins import lookup_side
from brewledger.functions.ratios import safe_ratio
from brewledger.schema import KEY, LABEL_DIMENSIONS

REVENUE = T.DecimalType(28, 4)

# Name of the share column per breakdown; the payment mart's is shorter than the others.
SHARE_COLUMNS = {
    "item": "item_revenue_share_pct",
    "location": "location_revenue_share_pct",
    "payment_method": "payment_revenue_share_pct",
}


def sales_measures() -> list[Column]:
    """revenue, transactions and units_sold; NULL totals and quantities count as 0."""
    return [
        F.sum(F.coalesce("total_spent", F.lit(0))).cast(REVENUE).alias("revenue"),
        F.count_distinct(KEY).cast(T.LongType()).alias("transactions"),
        F.sum(F.coalesce("quantity", F.lit(0))).cast(T.LongType()).alias("units_sold"),
    ]


def with_dates(fact: DataFrame, dim_date: DataFrame, proven_small: bool = False) -> DataFrame:
    """Fact rows with sales_date and is_unknown_date; undated sales meet the -1 row."""
    dates = dim_date.select(
        "date_key",
        F.col("full_date").alias("sales_date"),
        F.col("is_unknown").alias("is_unknown_date"),
    )
    return fact.join(lookup_side(dates, proven_small), "date_key")


def daily_totals(fact: DataFrame, dim_date: DataFrame, proven_small: bool = False) -> DataFrame:
    """Revenue, transactions, units and fact rows per day.

    Totals of sales that share no transaction_id add up to the totals of all of them.
    """
    days = with_dates(fact, dim_date, proven_small).groupBy("sales_date", "is_unknown_date")
    return days.agg(*sales_measures(), F.count(F.lit(1)).alias("fact_rows"))


def with_averages(totals: DataFrame) -> DataFrame:
    """Daily totals with average ticket and selling price."""
    return totals.select(
        "sales_date",
        "is_unknown_date",
        "revenue",
        "transactions",
        "units_sold",
        safe_ratio(F.col("revenue"), F.col("transactions")).alias("avg_ticket"),
        safe_ratio(F.col("revenue"), F.col("units_sold")).alias("avg_selling_price"),
        *[c for c in totals.columns if c == "fact_rows"],
    )


def daily_sales(fact: DataFrame, dim_date: DataFrame, proven_small: bool = False) -> DataFrame:
    """Revenue, transactions, units, average ticket and selling price per day, undated last."""
    totals = daily_totals(fact, dim_date, proven_small).drop("fact_rows")
    return with_averages(totals).orderBy(F.col("sales_date").asc_nulls_last())


def daily_sales_by(
    fact: DataFrame, dim_date: DataFrame, dim: DataFrame, column: str, proven_small: bool = False
) -> DataFrame:
    """Daily sales per member of one label dimension, with the member's share of the day.

    Aggregation runs before the share window, so the window only sees one row
    per day and member.
    """
    key, name, _ = LABEL_DIMENSIONS[column]
    flag = "is_unknown_" + ("payment_method" if column == "payment_method" else column)
    share = SHARE_COLUMNS[column]
    members = dim.select(key, name, F.col("is_unknown").alias(flag))
    g = (
        with_dates(fact, dim_date, proven_small)
        .join(lookup_side(members, proven_small), key)
        .groupBy("sales_date", "is_unknown_date", key, name, flag)
        .agg(*sales_measures())
    )
    day = Window.partitionBy("sales_date", "is_unknown_date")
    return g.select(
        "sales_date",
        "is_unknown_date",
        key,
        name,
        flag,
        "revenue",
        "transactions",
        "units_sold",
        safe_ratio(F.col("revenue"), F.sum("revenue").over(day)).alias(share),
        safe_ratio(F.col("revenue"), F.col("transactions")).alias("avg_ticket"),
        safe_ratio(F.col("revenue"), F.col("units_sold")).alias("avg_selling_price"),
    ).orderBy(F.col("sales_date").asc_nulls_last(), F.col("revenue").desc(), F.col(name).asc())
