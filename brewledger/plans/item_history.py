"""An item dimension that lasts: keys never change, and each price an item had keeps its own dated version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewledger.functions.ranks import rank_distinct
from brewledger.operators.prices import named_sales, usual_price
from brewledger.plans.publish import Publisher
from brewledger.schema import LABEL_DIMENSIONS, UNKNOWN_KEY

VERSIONS = "item_key bigint, item_name string, price_per_unit decimal(18,4), valid_from date, valid_to date"


def monthly_prices(curated: DataFrame) -> DataFrame:
    """month, item_name and the item's usual price in that month."""
    return usual_price(named_sales(curated, "item").withColumn("month", F.trunc("transaction_date", "month").cast("date")), ["month", "item_name"])


def merge_month(versions: DataFrame, prices: DataFrame, month: dt.date) -> DataFrame:
    """The dimension after `month`, in which items had the `prices` (item_name, price_per_unit; one row each).

    An item whose open version has another price gets that version closed on `month` and a new
    one opened.  A version that the same month opened takes the new price itself, so a
    month can be built again, with late sales or without.  New items get the keys after the
    highest one, in code point order of name.  Items without a price stay as they are.
    """
    first_day = F.lit(month)
    seen = prices.select("item_name", F.col("price_per_unit").alias("_now"))
    moved = F.col("valid_to").isNull() & (F.col("_now") != F.col("price_per_unit"))
    kept = F.struct("item_key", "item_name", "price_per_unit", "valid_from", F.when(moved, first_day).otherwise(F.col("valid_to")).alias("valid_to"))
    opened = F.struct("item_key", "item_name", F.col("_now").alias("price_per_unit"), first_day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    again = moved & (F.col("valid_from") == first_day)
    rows = F.when(again, F.array(opened)).when(moved, F.array(kept, opened)).otherwise(F.array(kept))
    known = versions.join(seen, "item_name", "left").select(F.inline(rows))

    names = versions.where(F.col("item_key") != UNKNOWN_KEY).select("item_name").distinct()
    fresh = prices.join(names, "item_name", "left_anti").checkpoint()
    highest = versions.agg(F.greatest(F.max("item_key"), F.lit(0))).first()[0] or 0
    numbered = rank_distinct(fresh, "item_name", "_rank").select(
        (F.col("_rank") + highest).alias("item_key"), "item_name", "price_per_unit", first_day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    return known.union(numbered)


def build_month(publisher: Publisher, prices: DataFrame, month: dt.date, layer: str, name: str) -> DataFrame:
    """Merge one month into the lasting table `layer.name`; the first build creates it with its unknown member."""
    spark = publisher.spark
    if spark.catalog.tableExists(f"{layer}.{name}"):
        versions = spark.table(publisher.qualified(layer, name))
    else:
        unknown = LABEL_DIMENSIONS["item"][2]
        versions = spark.createDataFrame([(UNKNOWN_KEY, unknown, None, None, None)], VERSIONS)
    return publisher.table(merge_month(versions, prices, month), layer, name)[0]


def build_months(publisher: Publisher, curated: DataFrame, layer: str, name: str, folder: str, again: int = 0) -> DataFrame:
    """Build every month that has priced sales, in order, into `layer.name`, and the last one `again` times more.

    Prices are written to the new folder `folder` by month first, so each build reads its own month's only.
    """
    monthly_prices(curated).write.partitionBy("month").parquet(folder)
    prices = publisher.spark.read.schema("item_name string, price_per_unit decimal(18,4), month date").parquet(folder)
    months = [r.month for r in prices.select("month").distinct().orderBy("month").collect()]
    for month in months + months[-1:] * again:
        build_month(publisher, prices.where(F.col("month") == month).drop("month"), month, layer, name)
    if not months:
        return build_month(publisher, prices.drop("month"), dt.date.min, layer, name)
    return publisher.spark.table(publisher.qualified(layer, name))
