"""Ingest jobs: apply feed files to the landing table and report on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.functions.joins import small_side
from brewledger.functions.partitions import dealt_by, partitions_for
from brewledger.operators.ingest import (
    INVALID_KEY,
    LOADED,
    file_status,
    loaded_lines,
    merge_upserts,
    prepare_lines,
    upsert_by_key,
    winning_lines,
)
from brewledger.plans.keyed_table import KeyedTable
from brewledger.plans.landing import LandingStore
from brewledger.plans.publish import Publisher
from brewledger.schema import FEED_LINES_SCHEMA, KEY, LANDED_SCHEMA, SALES_COLUMNS, VALUE_COLUMNS
from brewledger.sources.feed_csv import read_feed_csv, read_headers


@dataclass
class Feed:
    """The feed: one row per file and one row per data line."""

    feed_files: DataFrame
    lines: DataFrame

    def status(self) -> DataFrame:
        return file_status(self.feed_files, self.lines)


def apply_all(landed: DataFrame, feed: Feed) -> DataFrame:
    """The landing table after every valid file, as one merge by key."""
    status = feed.status()
    return merge_upserts(landed, prepare_lines(loaded_lines(feed.lines, status)))


def ingest_batches(landed: DataFrame, feed: Feed, out_path: str) -> DataFrame:
    """Validate all files, apply the valid ones and write the landing table to `out_path`."""
    apply_all(landed, feed).write.parquet(out_path)
    return landed.sparkSession.read.parquet(out_path)


def ingest_into_table(
    publisher: Publisher,
    feed: Feed,
    layer: str,
    name: str,
    seed: DataFrame | None = None,
    buckets: int | None = None,
    fresh: bool = False,
) -> tuple[DataFrame, int]:
    """Apply every valid feed file to the landing table `layer.name`, kept bucketed by key.

    When the table does not exist yet, or always with `fresh`, it is created from `seed`,
    or from the feed alone without one.  Returns the new table and its row count.
    """
    status = feed.status().select("batch_id", "input_rows", "status").checkpoint()
    table = KeyedTable(publisher, layer, name, fresh)
    upsert_files(table, feed.lines, status, seed, buckets)
    return table.current(), table.rows_at(table.version)


def upsert_files(
    table: KeyedTable,
    sent: DataFrame,
    status: DataFrame,
    seed: DataFrame | None = None,
    buckets: int | None = None,
) -> int:
    """Upsert into `table` the lines `sent` of the files that `status` has as loaded; return how many keys these have.

    Each key's winning line is resolved over the feed alone.  Beside a much larger
    table the winners are only added to its changes (see KeyedTable).  Otherwise they are
    joined with the stored rows, and the table is written anew: once it is bucketed, the
    join reads it bucket by bucket, so only feed lines are shuffled.  The first
    load shuffles the seed once, in the same join.  Without `buckets` a bucket gets about
    ROWS_PER_TASK rows; an existing table keeps its number of buckets until they are four times as large.
    """
    spark, stored = sent.sparkSession, table.parts
    count = status.filter(F.col("status") == LOADED).agg(F.coalesce(F.sum("input_rows"), F.lit(0))).first()[0]
    lines = prepare_lines(loaded_lines(sent, status))
    if stored:
        target, before = table.stored(), stored.stored_rows + stored.changed_rows  # at most
    elif seed is not None:
        target, before = seed.select(*SALES_COLUMNS), seed.count()
    else:
        target, before = spark.createDataFrame([], LANDED_SCHEMA), 0
    held = table.buckets if stored else None
    n, fitting = held or buckets, partitions_for(spark, before + count)
    n = n if n and (buckets or fitting <= 4 * n) else fitting
    winners = winning_lines(lines.repartition(n, KEY)).select(KEY, *VALUE_COLUMNS)
    if held == n and stored.takes(count):
        return table.add(winners) if count else 0
    keys = Observation()
    changes = table.with_changes(winners, n).observe(keys, F.count_if("sent").alias("sent"))
    table.replace(upsert_by_key(target, changes), n)
    return keys.get["sent"] if count else 0  # an empty side of the join may leave the plan, and its observation with it


def ingest_csv(spark: SparkSession, csv_path: str, current: DataFrame | None, out_path: str) -> int:
    """Ingest the CSV export(s) at `csv_path` into `current` and write the result to `out_path`.

    Files apply in file-name order, each line by its own file's header.  A
    file whose header lacks required columns, or that has a blank or token key,
    rejects the whole load with a ValueError naming the problem, and nothing is
    written.  Header-only input writes nothing.  Otherwise the upserted table
    (or, with no `current` table, the new one) is written to `out_path`, a
    folder that must not exist yet.  Returns the number of input lines,
    repeated keys included.
    """
    headers = read_headers(spark, csv_path)
    files = headers.select(
        F.dense_rank().over(Window.orderBy("file_name")).cast(T.LongType()).alias("batch_id"),
        "file_name",
        "header_line",
        F.lit(None).cast(T.TimestampNTZType()).alias("received_at"),
    )
    lines = read_feed_csv(spark, csv_path, files)
    status = file_status(files, lines).collect()
    missing = sorted({c for r in status for c in r.missing})
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    if any(r.status == INVALID_KEY for r in status):
        raise ValueError(f"{KEY} is missing, blank or a missing-value token; nothing was loaded")
    input_rows = sum(int(r.input_rows) for r in status)
    if input_rows == 0:
        return 0
    target = current if current is not None else spark.createDataFrame([], LANDED_SCHEMA)
    merge_upserts(target, prepare_lines(lines)).write.parquet(out_path)
    return input_rows


def ingest_exports(
    publisher: Publisher,
    csv_path: str,
    feed_files: DataFrame,
    layer: str,
    name: str,
    inbox: str,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Ingest the tills' CSV exports under `csv_path`, listed in `feed_files`, into the landing table `layer.name`.

    Invalid files are skipped whole.  The text is parsed once, into the new folder
    `inbox`; validation and upsert read the columns they need from there.  A record's number stands for its line's,
    as both put the records of a file in the same order.
    """
    records = read_feed_csv(publisher.spark, csv_path, feed_files, number="record_no")
    records.withColumnRenamed("record_no", "line_no").write.parquet(inbox)
    lines = publisher.spark.read.schema(FEED_LINES_SCHEMA).parquet(inbox)
    return ingest_into_table(publisher, Feed(feed_files, lines), layer, name, seed)[0]


def ingest_one_file(
    publisher: Publisher, feed: Feed, batch_id: int, layer: str, name: str, seed: DataFrame | None = None
) -> DataFrame:
    """Ingest the file `batch_id` into the landing table `layer.name`: report batch_id, input_rows and status.

    The first loaded file creates the table, from `seed` if given; later runs
    upsert into it.  A rejected or empty file changes and creates nothing.
    """
    one = Feed(
        feed.feed_files.filter(F.col("batch_id") == batch_id),
        feed.lines.filter(F.col("batch_id") == batch_id),
    )
    report = one.status().select("batch_id", "input_rows", "status").collect()
    if not report:
        raise ValueError(f"no feed file with batch_id {batch_id}")
    row = report[0]
    if row.status == LOADED:
        ingest_into_table(publisher, one, layer, name, seed)
    return publisher.spark.createDataFrame(
        [(int(row.batch_id), int(row.input_rows), row.status)],
        "batch_id bigint, input_rows bigint, status string",
    )


@dataclass(frozen=True)
class IngestRun:
    """What one run of the ingest did to the landing table.

    New keys and landed rows are counted when first asked for.  Runs through the same KeyedTable
    are then counted together, so a log of many runs is best read after the last one.
    """

    files: int
    loaded_files: int
    keys: int
    table: KeyedTable
    before: int  # the table's versions before and after the run
    after: int

    @property
    def landed_rows(self) -> int:
        return self.table.rows_at(self.after)

    @property
    def new_keys(self) -> int:
        return self.landed_rows - self.table.rows_at(self.before)

    @property
    def updated_keys(self) -> int:
        return self.keys - self.new_keys


def run_ingest(table: KeyedTable, feed: Feed) -> IngestRun:
    """Upsert the feed's valid files into the lasting `table` and tell what changed.

    The first run with a valid file creates the table.  Keys that the table held
    before count as updated, whether or not their values changed.  A run without
    a valid file writes nothing.
    """
    status = feed.status().select("batch_id", "input_rows", "status").checkpoint()
    files, loaded = status.agg(F.count(F.lit(1)), F.count_if(F.col("status") == LOADED)).first()
    before = table.version
    keys = upsert_files(table, feed.lines, status) if loaded else 0
    return IngestRun(files, loaded, keys, table, before, table.version)


def run_monthly_ingests(publisher: Publisher, feed: Feed, layer: str, name: str, inbox: str) -> DataFrame:
    """Run the ingest once per calendar month, each with the files received in it, and log the runs.

    Every run upserts into the table that earlier runs left, so a later run's
    values win whatever the batch_id.  The feed's lines are first written to
    `inbox`, a new folder, by month of receipt; each run then reads its own month only.
    """
    spark = publisher.spark
    month = F.trunc("received_at", "month").alias("run_month")
    received = feed.feed_files.filter(F.col("received_at").isNotNull()).select("*", month)
    months = small_side(received.select("batch_id", "run_month"))
    feed.lines.join(months, "batch_id").write.partitionBy("run_month").parquet(inbox)
    by_month = T.StructType([*FEED_LINES_SCHEMA, T.StructField("run_month", T.DateType())])
    lines = spark.read.schema(by_month).parquet(inbox)
    table, runs = KeyedTable(publisher, layer, name), []
    for (run_month,) in received.select("run_month").distinct().orderBy("run_month").collect():
        due = F.col("run_month") == F.lit(run_month)
        runs.append((run_month, run_ingest(table, Feed(received.filter(due), lines.filter(due).drop("run_month")))))
    return spark.createDataFrame(
        [(month, run.files, run.loaded_files, run.new_keys, run.updated_keys, run.landed_rows) for month, run in runs],
        "run_month date, files bigint, loaded_files bigint, new_keys bigint, updated_keys bigint, landed_rows bigint",
    )


def first_batch_id(feed_files: DataFrame) -> int:
    return feed_files.agg(F.min("batch_id")).first()[0]


def upsert_first_valid_file(landed: DataFrame, feed: Feed) -> DataFrame:
    """The landing table after the first valid, non-empty file alone."""
    status = feed.status().filter(F.col("status") == LOADED)
    first = status.agg(F.min("batch_id").alias("batch_id"))
    # `first` is a global aggregate: exactly one row.
    lines = feed.lines.join(F.broadcast(first), "batch_id", "left_semi")
    return merge_upserts(landed, prepare_lines(lines))


def commit_groups(status: DataFrame, committed: DataFrame, files_per_commit: int) -> list[list[int]]:
    """The batch_ids of each pending commit of loaded files, in batch order: one number per file reaches the driver."""
    pending = status.filter(F.col("status") == LOADED).select("batch_id").join(
        committed.select("batch_id"), "batch_id", "left_anti"
    )
    ids = [int(r.batch_id) for r in pending.orderBy("batch_id").collect()]
    return [ids[i : i + files_per_commit] for i in range(0, len(ids), files_per_commit)]


def resumable_ingest(
    store: LandingStore,
    feed: Feed,
    files_per_commit: int = 1,
    stop_after_batch: int | None = None,
) -> bool:
    """Commit valid files in batch order, groups of `files_per_commit` at a time.

    The lines of all pending files are staged in one write, so a commit only adds a log record.
    Files already in the store's log are skipped, so a restarted run resumes
    after the last committed file; re-applying one would change nothing anyway.
    With `stop_after_batch`, the run stops right after the commit that reaches
    that batch id (or before the first one past it, when that file itself is
    not loaded), as an interrupted run would.  Returns True when every file is
    done.
    """
    status = feed.status().checkpoint()
    committed = store.log().select("batch_id").checkpoint()
    groups = commit_groups(status, committed, files_per_commit)
    if not groups:
        return True
    pending = status.filter(F.col("status") == LOADED).select("batch_id").join(committed, "batch_id", "left_anti")
    staged = store.stage(prepare_lines(feed.lines.join(small_side(pending), "batch_id", "left_semi")))
    for batch_ids in groups:
        if stop_after_batch is not None and batch_ids[0] > stop_after_batch:
            return False
        store.commit_staged(staged, batch_ids)
        if stop_after_batch is not None and batch_ids[-1] >= stop_after_batch:
            return False
    return True


def batch_summary(landed: DataFrame, feed: Feed) -> DataFrame:
    """Per file: lines, distinct keys, status, and keys it inserted or updated.

    A key of a loaded file is new when neither the stored table nor an earlier
    loaded file holds it.  Lines are repartitioned by key once, and both the
    per-file distinct and the first-file window reuse that partitioning.
    """
    status = feed.status()
    keys = feed.lines.filter(F.col(KEY).isNotNull()).select(KEY, "batch_id")
    per_file_keys = (
        dealt_by(keys, KEY, rows=feed.lines.count()).groupBy(KEY, "batch_id").agg(F.lit(1).alias("_one")).drop("_one")
    )
    distinct_keys = per_file_keys.groupBy("batch_id").agg(F.count(F.lit(1)).alias("distinct_keys"))
    loaded_keys = per_file_keys.join(
        small_side(status.filter(F.col("status") != LOADED).select("batch_id")), "batch_id", "left_anti"
    )
    first_file = loaded_keys.withColumn("_first", F.min("batch_id").over(Window.partitionBy(KEY)))
    # Only stored keys that the feed mentions matter.  Adaptive execution
    # broadcasts the feed's key set when it turns out small, so a large landing
    # table is then filtered without being shuffled.
    feed_keys = loaded_keys.select(KEY).distinct()
    stored = landed.select(KEY).join(feed_keys, KEY, "left_semi").withColumn("_stored", F.lit(True))
    flagged = first_file.join(stored, KEY, "left").select(
        "batch_id",
        (F.col("_stored").isNull() & (F.col("batch_id") == F.col("_first"))).alias("_new"),
    )
    changes = flagged.groupBy("batch_id").agg(
        F.count_if("_new").alias("new_keys"), F.count_if(~F.col("_new")).alias("updated_keys")
    )
    return (
        status.join(distinct_keys, "batch_id", "left")
        .join(changes, "batch_id", "left")
        .select(
            "batch_id",
            "file_name",
            "input_rows",
            F.coalesce("distinct_keys", F.lit(0)).cast(T.LongType()).alias("distinct_keys"),
            "status",
            F.when(F.col("status") == LOADED, F.coalesce("new_keys", F.lit(0))).otherwise(0).cast(T.LongType()).alias("new_keys"),
            F.when(F.col("status") == LOADED, F.coalesce("updated_keys", F.lit(0))).otherwise(0).cast(T.LongType()).alias("updated_keys"),
        )
    )


def rejected_lines(feed: Feed) -> DataFrame:
    """Every line of a rejected file with the reason: batch_id, line_no, transaction_id, reason."""
    status = feed.status().filter(
        (F.col("status") != LOADED) & (F.col("status") != "empty")
    ).select("batch_id", F.col("status").alias("reason"))
    return feed.lines.join(small_side(status), "batch_id").select(
        "batch_id", "line_no", KEY, "reason"
    )


def upsert_change_log(landed: DataFrame, feed: Feed) -> DataFrame:
    """Each key applied by a valid file: insert, update (with changed columns) or same."""
    status = feed.status()
    after = winning_lines(prepare_lines(loaded_lines(feed.lines, status)))
    # Stored rows of the applied keys only; see batch_summary for the join plan.
    touched = landed.join(after.select(KEY), KEY, "left_semi")
    before = touched.select(KEY, *[F.col(c).alias("_old_" + c) for c in VALUE_COLUMNS]).withColumn(
        "_stored", F.lit(True)
    )
    j = after.join(before, KEY, "left")
    differs = [F.when(~F.col(c).eqNullSafe(F.col("_old_" + c)), F.lit(c)) for c in VALUE_COLUMNS]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    is_insert = F.col("_stored").isNull()
    return j.select(
        KEY,
        F.when(is_insert, F.lit("insert"))
        .when(F.size(changed) > 0, F.lit("update"))
        .otherwise(F.lit("same"))
        .alias("change"),
        F.when(is_insert, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )

