"""Live results over the shop's web events: hourly counts, sign-ups without a purchase, purchases after errors.

Events arrive as a folder of Parquet files, oldest first, and some arrive days late.  Two of the jobs keep their
state as a table with one version per micro-batch: a micro-batch that runs again after a restart starts from the
version before it, so nothing counts twice.  The third is a join of two streams, whose state Spark keeps.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewledger.streaming.feed_stream import VersionedTable

EVENTS_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"
HOUR = timedelta(hours=1)
WEEK = timedelta(days=7)


def event_stream(spark: SparkSession, events_dir: str, files_per_trigger: int) -> DataFrame:
    """Events with a time and the file they came in, `files_per_trigger` files per micro-batch."""
    return (
        spark.readStream.schema(EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(events_dir)
        .where("ts IS NOT NULL")
        .select("*", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file"))
    )


def _run(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def count_hourly_events(
    spark: SparkSession, events_dir: str, root: str, lateness: timedelta = timedelta(hours=24), files_per_trigger: int = 8
) -> DataFrame:
    """hour_start, events and late_events of every clock hour, after all files that are there.

    An event is late if its hour ended `lateness` or more before the latest event in all earlier files,
    however many files share a micro-batch.  Late events go to the table `late` under `root` and leave their hour's count as it is.  Event ids are only
    kept for hours that can still change; of older hours the count remains.  Call again for new files.
    """
    counted, late = VersionedTable(spark, f"{root}/counted"), VersionedTable(spark, f"{root}/late")

    def apply(batch: DataFrame, epoch: int) -> None:
        before = counted.latest(before_epoch=epoch)
        known_latest = F.lit(before.select("latest").first().latest if before else None).cast("timestamp_ntz")
        # One row per file of the micro-batch.
        files = batch.groupBy("file").agg(F.max("ts").alias("newest"))
        earlier = F.max("newest").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
        files = files.select("file", F.greatest(earlier, known_latest).alias("earlier"), "newest")
        latest = files.agg(F.greatest(F.max("newest"), known_latest).alias("ts")).first().ts
        if latest is None:
            return
        arrived = batch.select(F.window("ts", "1 hour").start.alias("hour_start"), "event_id", "file").join(F.broadcast(files), "file")
        is_late = F.coalesce(F.col("hour_start") <= F.col("earlier") - F.lit(lateness + HOUR), F.lit(False))
        late.write(arrived.where(is_late).select("hour_start", "event_id").distinct(), epoch)
        known = arrived.where(~is_late).select("hour_start", "event_id", F.col("event_id").isNotNull().cast("long").alias("events"))
        if before:
            known = known.union(before.select("hour_start", "event_id", "events"))
        closed = F.col("hour_start") <= F.lit(latest - lateness - HOUR).cast("timestamp_ntz")
        counts = known.distinct().groupBy("hour_start", F.when(~closed, F.col("event_id")).alias("event_id")).agg(F.sum("events").alias("events"))
        counted.write(counts.withColumn("latest", F.lit(latest).cast("timestamp_ntz")), epoch)

    _run(event_stream(spark, events_dir, files_per_trigger), apply, f"{root}/checkpoint")
    none = spark.createDataFrame([], "hour_start timestamp_ntz, event_id long, events long")
    in_time = (counted.latest() or none).select("hour_start", "events", F.lit(0).cast("long").alias("late_events"))
    aside = (late.all_epochs() or none).select("hour_start", "event_id").distinct()
    aside = aside.select("hour_start", F.lit(0).cast("long").alias("events"), F.col("event_id").isNotNull().cast("long").alias("late_events"))
    return in_time.union(aside).groupBy("hour_start").agg(F.sum("events").alias("events"), F.sum("late_events").alias("late_events"))


def without_purchase(signups: DataFrame, purchases: DataFrame, within: timedelta = WEEK) -> DataFrame:
    """The distinct sign-ups (event_id, user_id, ts) whose user buys nothing from then until `within` later, that instant included.

    Of a user's purchases on one day only the first and last matter, so a busy user's purchases shrink to
    one row a day before they meet the sign-ups, and each day meets them in a task of its own.
    """
    days = purchases.groupBy("user_id", F.to_date("ts").alias("day")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    until = F.col("ts") + F.lit(within)
    watched = signups.select("event_id", "user_id", "ts").distinct().withColumn(
        "day", F.explode(F.sequence(F.to_date("ts"), F.to_date(until)))
    )
    bought = F.coalesce((F.col("last") >= F.col("ts")) & (F.col("first") <= until), F.lit(False))
    return (
        watched.join(days, ["user_id", "day"], "left")
        .groupBy("event_id", "user_id", "ts")
        .agg(F.max(bought).alias("bought"))
        .where("NOT bought")
        .select("event_id", "user_id", "ts")
    )


def find_signups_without_purchase(
    spark: SparkSession, events_dir: str, root: str, lateness: timedelta = timedelta(days=6), files_per_trigger: int = 8
) -> DataFrame:
    """event_id, user_id and signup_at of sign-ups whose user bought nothing in the seven days since.

    Sign-ups younger than seven days, seen from the latest event, are undecided and have no row.  Events may arrive up to
    `lateness` after later ones.  Once a sign-up is older than both spans together, its report is
    final: it goes to the table `reported` under `root`, and its state and that of purchases as old is dropped.
    """
    state, reported = VersionedTable(spark, f"{root}/open"), VersionedTable(spark, f"{root}/reported")

    def of_type(events: DataFrame, event_type: str) -> DataFrame:
        return events.where((F.col("event_type") == event_type) & F.col("user_id").isNotNull())

    def before(latest: object, span: timedelta) -> Column:
        return F.col("ts") <= F.lit(latest - span).cast("timestamp_ntz")

    def apply(batch: DataFrame, epoch: int) -> None:
        columns = ["event_id", "ts", "user_id", "event_type"]
        earlier = state.latest(before_epoch=epoch)
        seen = batch.select(columns).union(earlier.select(columns)) if earlier else batch.select(columns)
        latest = seen.agg(F.max("ts").alias("ts")).first().ts
        if latest is None:
            return
        final = before(latest, WEEK + lateness)
        reported.write(without_purchase(of_type(seen, "signup").where(final), of_type(seen, "purchase")), epoch)
        needed = F.col("event_type").isin("signup", "purchase") & F.col("user_id").isNotNull() & ~final
        # The latest event stays whatever it is, as it tells how far the stream has come.
        state.write(seen.where(needed | (F.col("ts") == F.lit(latest).cast("timestamp_ntz"))).distinct(), epoch)

    _run(event_stream(spark, events_dir, files_per_trigger), apply, f"{root}/checkpoint")
    found = reported.all_epochs() or spark.createDataFrame([], "event_id long, user_id long, ts timestamp_ntz")
    if still_open := state.latest():
        latest = still_open.agg(F.max("ts").alias("ts")).first().ts
        due = of_type(still_open, "signup").where(before(latest, WEEK))
        found = found.union(without_purchase(due, of_type(still_open, "purchase")))
    return found.distinct().withColumnRenamed("ts", "signup_at")


def pair_purchases_with_errors(
    spark: SparkSession, events_dir: str, root: str, lateness: str = "6 days", files_per_trigger: int = 8
) -> DataFrame:
    """user_id, error_id, error_at, purchase_id and purchase_at of purchases up to an hour after an error of the same user.

    Errors and purchases are two streams.  They meet by user and clock hour, so that a busy user's events spread over
    tasks; an error waits in its own hour and in the next.  Spark drops both once they are `lateness`
    behind and can no longer pair.  New pairs are added to the table `pairs` under `root`.
    """
    # Watermarks need an instant; the local times are taken as UTC, whatever the session's time zone.
    instant = F.expr("timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', ts))")

    def side(event_type: str, name: str) -> DataFrame:
        return (
            event_stream(spark, events_dir, files_per_trigger)
            .where((F.col("event_type") == event_type) & F.col("user_id").isNotNull())
            .select("user_id", F.col("event_id").alias(f"{name}_id"), F.col("ts").alias(f"{name}_at"), instant.alias(f"{name}_instant"))
            .withWatermark(f"{name}_instant", lateness)
        )

    hour = lambda name: F.floor(F.unix_seconds(f"{name}_instant") / 3600)
    errors = side("error", "error").withColumn("hour", F.explode(F.array(hour("error"), hour("error") + 1)))
    purchases = side("purchase", "purchase").withColumn("hour", hour("purchase")).withColumnRenamed("user_id", "buyer")
    pairs = errors.join(
        purchases.withColumnRenamed("hour", "purchase_hour"),
        F.expr(
            "user_id = buyer AND hour = purchase_hour AND purchase_instant > error_instant "
            "AND purchase_instant <= error_instant + INTERVAL 1 HOUR"
        ),
    ).select("user_id", "error_id", "error_at", "purchase_id", "purchase_at")
    query = (
        pairs.writeStream.format("parquet")
        .option("path", f"{root}/pairs")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(pairs.schema).parquet(f"{root}/pairs").distinct()
