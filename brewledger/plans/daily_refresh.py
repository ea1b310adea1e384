"""Renewing only those days of a stored daily mart whose sales an ingest changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewledger.functions.joins import small_side
from brewledger.operators.ingest import LOADED
from brewledger.operators.marts import daily_totals, with_averages
from brewledger.plans.ingest_jobs import Feed, apply_all, ingest_into_table
from brewledger.plans.publish import Publisher
from brewledger.plans.warehouse import Warehouse
from brewledger.schema import KEY


class DayStore:
    """A mart with one group of rows per sales_date, of which any days can be replaced.

    Each renewal adds the new rows of its days and then, as its commit, the list of these days.
    A day's rows are those of the last renewal that lists it; files are never changed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.rows, self.days = spark, f"{root}/rows", f"{root}/days"
        self.version = 0

    def renew(self, days: DataFrame, rows: DataFrame) -> None:
        """Replace the rows of `days` (sales_date; null for undated sales) by `rows`; days without rows disappear."""
        self.version += 1
        rows.withColumn("version", F.lit(self.version)).repartition(1).write.mode("append").parquet(self.rows)
        days.select("sales_date", F.lit(self.version).alias("version")).repartition(1).write.mode("append").parquet(self.days)

    def current(self) -> DataFrame:
        """The whole mart, with the `version` that each day's rows came with."""
        latest = self.spark.read.parquet(self.days).groupBy("sales_date").agg(F.max("version").alias("_latest"))
        latest = latest.withColumnRenamed("sales_date", "_day")
        rows = self.spark.read.parquet(self.rows)
        return rows.join(
            small_side(latest), rows["sales_date"].eqNullSafe(latest["_day"]) & (F.col("version") == F.col("_latest"))
        ).drop("_day", "_latest")


def touched_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """The sales_dates, null included, that a curated row joined or left between two states of the same sales."""
    columns = before.columns
    moved = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    changed = moved.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return changed.select(F.col("transaction_date").alias("sales_date")).distinct()


def stored_totals(warehouse: Warehouse) -> DataFrame:
    """The daily totals of a warehouse's sales."""
    return daily_totals(warehouse.fact_sales, warehouse.dim_date, warehouse.dims_small)


def moved_totals(stored: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily totals `stored` once the sales that made up `before` make up `after`; days left without sales are missing.

    Exact, as both hold all rows of the same transactions and every measure is a sum or a count of transactions.
    """
    days, measures = ["sales_date", "is_unknown_date"], ["revenue", "transactions", "units_sold", "fact_rows"]
    gone = before.select(*days, *[(-F.col(m)).alias(m) for m in measures])
    parts = stored.select(*days, *measures).unionByName(gone).unionByName(after.select(*days, *measures))
    totals = parts.groupBy(*days).agg(*[F.sum(m).cast(stored.schema[m].dataType).alias(m) for m in measures])
    return totals.filter(F.col("fact_rows") > 0)


def ingest_and_refresh(
    publisher: Publisher, layer: str, name: str, feed: Feed, corrections: DataFrame, mart: DayStore
) -> DataFrame:
    """Ingest `feed` into the landing table `layer.name`, renew the days of the daily mart it touches, and return these.

    Sales of the feed are compared before and after; a line that changes nothing touches no day.
    The new totals of a day are its stored ones, less what these sales gave before, plus what they give now,
    so sales that the feed does not mention are not summed up again.
    """
    keys = feed.lines.select(KEY).distinct().checkpoint()
    table = publisher.spark.table(publisher.qualified(layer, name))
    sent = table.join(small_side(keys), KEY, "left_semi").checkpoint()
    before, after = (Warehouse(sales, corrections) for sales in (sent, apply_all(sent, feed)))
    for state in (before, after):
        state.curated_sales = state.curated_sales.checkpoint()
    ingest_into_table(publisher, feed, layer, name)
    days = touched_days(before.curated_sales, after.curated_sales).checkpoint()
    touched = small_side(days.withColumnRenamed("sales_date", "_day"))
    totals = moved_totals(mart.current(), stored_totals(before), stored_totals(after))
    renewed = totals.join(touched, F.col("sales_date").eqNullSafe(touched["_day"]), "left_semi")
    mart.renew(days, with_averages(renewed).checkpoint())
    return days


def ingest_newest_file(publisher: Publisher, landed: DataFrame, feed: Feed, corrections: DataFrame, layer: str, name: str, root: str) -> DataFrame:
    """Bring landing table and daily mart up to the last but one valid file, ingest the newest one, and return the mart.

    `refreshed` marks the days that the newest file touched.
    """
    valid = feed.status().where(F.col("status") == LOADED)
    newest = valid.agg(F.max("batch_id")).first()[0]

    def files(condition) -> Feed:
        return Feed(feed.feed_files.where(condition), feed.lines.where(condition))

    last = F.col("batch_id") == (-1 if newest is None else newest)
    table, _ = ingest_into_table(publisher, files(~last), layer, name, seed=landed)
    mart, built = DayStore(publisher.spark, root), with_averages(stored_totals(Warehouse(table, corrections))).checkpoint()
    mart.renew(built.select("sales_date").distinct(), built)
    if newest is not None:
        ingest_and_refresh(publisher, layer, name, files(last), corrections, mart)
    return mart.current().withColumn("refreshed", F.col("version") > 1).drop("version", "fact_rows")
