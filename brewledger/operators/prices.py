"""What items cost and when: the price in force at each sale, price periods and differences between locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewledger.functions.partitions import dealt_by
from brewledger.functions.text import trim_blanks
from brewledger.schema import KEY


def named_sales(curated: DataFrame, *labels: str) -> DataFrame:
    """Dated rows with space-trimmed, non-empty `labels`, the item as item_name."""
    rows = curated.where(F.col("transaction_date").isNotNull())
    for label in labels:
        rows = rows.withColumn(label, trim_blanks(F.col(label))).where(F.col(label) != "")
    return rows.withColumnRenamed("item", "item_name")


def usual_price(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """The most frequent price_per_unit of each group, the lowest on a tie; sales without one don't count.

    Prices are counted before their group meets, so a group's busiest price costs one row per task.
    """
    priced = sales.where(F.col("price_per_unit").isNotNull())
    counts = priced.groupBy(*by, "price_per_unit").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*by).agg(F.max_by("price_per_unit", F.struct("_n", -F.col("price_per_unit"))).alias("price_per_unit"))


def price_in_force(curated: DataFrame, rows: int | None = None) -> DataFrame:
    """Each dated sale of a named item with the price last charged for the item before it.

    Sales of an item follow each other by day, then by transaction_id.  An item's day is
    ordered on its own; the last price of earlier days reaches it as one row per item and day, so
    the sales of a popular item are spread over its days.  Sales are exchanged once, by item and day, and
    joined in the order that their days were sorted in, so a task sorts them once.  `rows`, about how many
    rows `curated` has, is counted if not given.
    """
    day = ["item_name", "transaction_date"]
    sales = named_sales(curated, "item").select(KEY, *day, "price_per_unit")
    sales = dealt_by(sales, *day, rows=curated.count() if rows is None else rows)
    closing = sales.groupBy(*day).agg(
        F.max_by("price_per_unit", F.when(F.col("price_per_unit").isNotNull(), F.col(KEY))).alias("_closing")
    )
    earlier_days = Window.partitionBy("item_name").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = closing.select(*day, F.last("_closing", ignorenulls=True).over(earlier_days).alias("_carried"))
    earlier_today = Window.partitionBy(*day).orderBy(KEY).rowsBetween(Window.unboundedPreceding, -1)
    today = sales.withColumn("_today", F.last("price_per_unit", ignorenulls=True).over(earlier_today))
    return today.join(carried, day).select(KEY, *day, "price_per_unit", F.coalesce("_today", "_carried").alias("price_in_force"))


def price_periods(curated: DataFrame) -> DataFrame:
    """item_name, location, price, from_date and to_date: spans of days in which a location kept an item's price.

    A day's price is the usual one of its sales.  It holds until the day before another price is
    charged there, and the last one until the latest day of all.
    """
    sales = named_sales(curated, "item", "location").where(F.col("price_per_unit").isNotNull())
    daily = usual_price(sales, ["item_name", "location", "transaction_date"])
    place = Window.partitionBy("item_name", "location").orderBy("transaction_date")
    starts = daily.withColumn("_before", F.lag("price_per_unit").over(place)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("price_per_unit"))
    )
    last_day = F.broadcast(daily.agg(F.max("transaction_date").alias("_last")))  # one row
    return starts.crossJoin(last_day).select(
        "item_name",
        "location",
        F.col("price_per_unit").alias("price"),
        F.col("transaction_date").alias("from_date"),
        F.coalesce(F.date_sub(F.lead("transaction_date").over(place), 1), "_last").alias("to_date"),
    )


def location_price_gaps(periods: DataFrame) -> DataFrame:
    """Pairs of price periods of one item at two locations that share days and differ in price.

    A sweep over the days on which some period of the item starts: each location's period
    of that day is carried forward, and only the periods that start meet the others.
    Two periods overlap from the day the later one starts, so each pair is met once.
    `periods` of a location must follow each other without gaps, as price_periods gives them.
    """
    period = F.struct("price", "from_date", "to_date")
    days = periods.select("item_name", F.col("from_date").alias("day")).distinct()
    opened = periods.groupBy("item_name", "location").agg(F.min("from_date").alias("_opened"))
    starting = periods.select("item_name", "location", F.col("from_date").alias("day"), period.alias("_starting"))
    so_far = Window.partitionBy("item_name", "location").orderBy("day")
    active = (
        opened.join(days, "item_name")
        .where(F.col("day") >= F.col("_opened"))
        .join(starting, ["item_name", "location", "day"], "left")
        .select("item_name", "location", "day", F.last("_starting", ignorenulls=True).over(so_far).alias("held"))
    )
    new = active.where(F.col("held.from_date") == F.col("day")).select("item_name", "day", F.col("location").alias("_at"), F.col("held").alias("_new"))
    met = new.join(active, ["item_name", "day"]).where(
        (F.col("held.price") != F.col("_new.price"))
        # Of two periods that start on one day, the first location's meets the other.
        & ((F.col("held.from_date") < F.col("day")) & (F.col("_at") != F.col("location")) | (F.col("_at") < F.col("location")))
    )
    first = F.col("_at") < F.col("location")
    return met.select(
        "item_name",
        F.least("_at", "location").alias("location_a"),
        F.greatest("_at", "location").alias("location_b"),
        F.when(first, F.col("_new.price")).otherwise(F.col("held.price")).alias("price_a"),
        F.when(first, F.col("held.price")).otherwise(F.col("_new.price")).alias("price_b"),
        F.col("day").alias("from_date"),
        F.least("_new.to_date", "held.to_date").alias("to_date"),
    )
