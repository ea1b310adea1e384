"""Feed validation, keyed upserts, resumable commits and streaming ingest on small feeds."""

import datetime as dt
import os

from pyspark.sql import functions as F

from brewledger.functions import partitions
from brewledger.functions.ranks import min_of_later, number_in_order
from brewledger.operators.clean import clean_sales
from brewledger.operators.ingest import (
    file_status,
    invalid_keys,
    latest_per_key,
    loaded_lines,
    merge_upserts,
    prepare_lines,
)
from brewledger.operators.reports import out_of_order_files
from brewledger.plans.ingest_jobs import Feed, apply_all, batch_summary, rejected_lines, resumable_ingest, upsert_change_log
from brewledger.plans import jobs
from brewledger.plans.warehouse import Warehouse
from brewledger.schema import FEED_FILES_SCHEMA, FEED_LINES_SCHEMA
from brewledger.sources.tables import SalesSources
from tests.builders import landed

HEADER = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date"
ARRIVED = dt.datetime(2024, 3, 1, 9, 30)


def line(batch, no, key, item="Tea", quantity="1", date="2024-02-28"):
    return (batch, no, key, item, quantity, "2.50", "2.50", "Cash", "In-store", date)


def feed(spark, files, lines):
    ff = spark.createDataFrame(files, FEED_FILES_SCHEMA)
    return Feed(ff, spark.createDataFrame(lines, FEED_LINES_SCHEMA))


def files(*specs):
    return [(b, f"pos_{b}.csv", header, ARRIVED) for b, header in specs]


def stored(spark):
    return landed(spark, [
        ("TXN_1", "Cake", "1", "3.00", "3.00", "Cash", "In-store", "2024-01-01"),
        ("TXN_2", "Tea", "1", "2.50", "2.50", "Cash", "In-store", "2024-01-01"),
    ])


def as_dict(df):
    return {r.transaction_id: r.asDict() for r in df.collect()}


def test_invalid_keys_include_blank_tokens_and_unicode_space(spark):
    lines = spark.createDataFrame(
        [line(1, 2, None), line(1, 3, " \t"), line(1, 4, "NA"), line(1, 5, " "), line(1, 6, " TXN_1"),
         line(1, 7, "na"), line(1, 8, "")],
        FEED_LINES_SCHEMA,
    )
    got = sorted(r.line_no for r in invalid_keys(lines).collect())
    assert got == [2, 3, 4, 5, 8]


def test_status_order_and_header_normalisation(spark):
    f = feed(
        spark,
        files((1, HEADER), (2, HEADER.replace("Price Per Unit", "Price  Per Unit")), (3, HEADER),
              (4, " transaction_id , ITEM,quantity,price_per_unit,total_spent,payment_method,location,transaction_date,Till"),
              (5, HEADER.replace(",Location", ""))),
        [line(1, 2, "TXN_3"), line(2, 2, "TXN_4"), line(4, 2, "TXN_5"), line(4, 3, "null"), line(5, 2, None)],
    )
    got = {r.batch_id: (r.status, r.input_rows) for r in f.status().collect()}
    assert got == {1: ("loaded", 1), 2: ("missing_columns", 1), 3: ("empty", 0), 4: ("invalid_key", 2),
                   5: ("missing_columns", 1)}
    reasons = {(r.batch_id, r.reason) for r in rejected_lines(f).collect()}
    assert reasons == {(2, "missing_columns"), (4, "invalid_key"), (5, "missing_columns")}


def test_later_line_wins_nulls_overwrite_and_replay_changes_nothing(spark):
    f = feed(
        spark,
        files((1, HEADER), (2, HEADER), (3, HEADER)),
        [line(1, 2, "TXN_1", item="Scone"), line(1, 3, "TXN_9", item="Bun"), line(2, 2, "TXN_1", item="N/A"),
         line(2, 3, "TXN_1", item="Muffin"), line(2, 4, "TXN_1", item="NA"), line(3, 2, " TXN_2", item="Pie")],
    )
    after = apply_all(stored(spark), f)
    got = as_dict(after)
    assert got["TXN_1"]["item"] is None
    assert got["TXN_9"]["item"] == "Bun"
    assert got["TXN_2"]["item"] == "Tea" and got[" TXN_2"]["item"] == "Pie"
    assert sorted(as_dict(apply_all(after, f)).items()) == sorted(got.items())


def test_an_invalid_file_changes_nothing(spark):
    f = feed(spark, files((1, HEADER)), [line(1, 2, "TXN_1", item="Scone"), line(1, 3, "  ")])
    assert as_dict(apply_all(stored(spark), f)) == as_dict(stored(spark))


def test_latest_per_key_keeps_the_highest_line(spark):
    lines = spark.createDataFrame([line(1, 2, "A", item="x"), line(1, 9, "A", item="y"), line(2, 3, "A", item="z"),
                                   line(1, 4, None)], FEED_LINES_SCHEMA)
    got = sorted((r.batch_id, r.line_no, r.item) for r in latest_per_key(lines).collect())
    assert got == [(1, 9, "y"), (2, 3, "z")]


def test_summary_counts_new_and_updated_keys(spark):
    f = feed(spark, files((1, HEADER), (2, HEADER), (3, HEADER)),
             [line(1, 2, "TXN_1"), line(1, 3, "TXN_7"), line(1, 4, "TXN_7"), line(2, 2, "TXN_7"), line(2, 3, "TXN_8"),
              line(3, 2, "")])
    got = {r.batch_id: (r.input_rows, r.distinct_keys, r.status, r.new_keys, r.updated_keys)
           for r in batch_summary(stored(spark), f).collect()}
    assert got == {1: (3, 2, "loaded", 1, 1), 2: (2, 2, "loaded", 1, 1), 3: (1, 1, "invalid_key", 0, 0)}


def test_summary_groups_a_bounded_number_of_lines_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 2)
    f = feed(spark, files((1, HEADER)), [line(1, n, f"TXN_{n}") for n in range(2, 62)])
    summary = batch_summary(stored(spark), f)
    assert "], 30" in summary._jdf.queryExecution().optimizedPlan().toString()
    assert summary.first().new_keys == 59  # TXN_2 is stored already


def test_change_log_lists_changed_columns_in_table_order(spark):
    f = feed(spark, files((1, HEADER)),
             [(1, 2, "TXN_1", "Cake", "2", "3.00", "3.00", "Cash", "Patio", "2024-01-01"),
              (1, 3, "TXN_2", "Tea", "1", "2.50", "2.50", "Cash", "In-store", "2024-01-01"),
              (1, 4, "TXN_5", "Tea", "1", "2.50", "2.50", "Cash", "In-store", "2024-01-01")])
    got = {r.transaction_id: (r.change, r.changed_columns) for r in upsert_change_log(stored(spark), f).collect()}
    assert got == {"TXN_1": ("update", ["quantity", "location"]), "TXN_2": ("same", []), "TXN_5": ("insert", [])}


def _write_base(spark, folder):
    stored(spark).write.parquet(folder)
    return folder


def test_merge_upserts_is_independent_of_input_order(spark):
    lines = prepare_lines(spark.createDataFrame(
        [line(2, 5, "K", item="late"), line(1, 9, "K", item="early"), line(2, 3, "K", item="mid")], FEED_LINES_SCHEMA))
    got = as_dict(merge_upserts(stored(spark), lines.orderBy(F.rand(7))))
    assert got["K"]["item"] == "late"


def test_status_counts_every_line(spark):
    f = feed(spark, files((1, HEADER)), [line(1, n, f"K{n % 3}") for n in range(2, 50)])
    assert file_status(f.feed_files, f.lines).first().input_rows == 48


def test_upserts_do_not_depend_on_the_join_plan(spark):
    table = stored(spark).union(stored(spark))  # every key is stored twice
    lines = prepare_lines(spark.createDataFrame([line(1, 2, "TXN_1", item="New"), line(1, 3, "TXN_9")], FEED_LINES_SCHEMA))
    found = []
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for threshold in ("-1", "10485760"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        found.append(sorted((r.transaction_id, r.item) for r in merge_upserts(table, lines).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert found[0] == found[1]
    assert found[0] == [("TXN_1", "New"), ("TXN_1", "New"), ("TXN_2", "Tea"), ("TXN_2", "Tea"), ("TXN_9", "Tea")]


def test_out_of_order_files(spark):
    t = dt.datetime(2024, 1, 1)
    arrivals = [(1, 0), (2, 30), (3, 10), (4, 20), (5, 40)]  # file 2 arrives after files 3 and 4
    ff = spark.createDataFrame(
        [(b, f"pos_{b}.csv", HEADER, t + dt.timedelta(hours=h)) for b, h in arrivals], FEED_FILES_SCHEMA
    )
    got = [(r.batch_id, r.overtaken_at, r.hours_late) for r in out_of_order_files(ff).collect()]
    assert got == [(2, t + dt.timedelta(hours=10), 20.0)]


def test_min_of_later_across_many_partitions(spark):
    values = [(i, (i * 7919) % 1000) for i in range(3000)]
    df = spark.createDataFrame(values, "k long, v long").repartition(11)
    got = {r.k: r.m for r in min_of_later(df, "k", "v", "m").collect()}
    expected, running = {}, None
    for k, v in sorted(values, reverse=True):
        expected[k] = running
        running = v if running is None else min(running, v)
    assert got == expected


def test_surrogate_key_drift_matches_two_separate_builds(spark, small_dir):
    src = SalesSources(spark, small_dir)
    f = Feed(src.feed_files, src.pos_batches)

    def keys(landed_df):
        dim = Warehouse(landed_df, src.sales_corrections).dim_item
        return {r.item_name: r.item_key for r in dim.collect() if r.is_unknown == "No"}

    before, after = keys(src.landed_sales), keys(apply_all(src.landed_sales, f))
    expected = {
        n: (before.get(n), after.get(n)) for n in set(before) | set(after) if before.get(n) != after.get(n)
    }
    got = {r.item_name: (r.key_before, r.key_after) for r in jobs.surrogate_key_drift(spark, small_dir).collect()}
    assert got == expected and got


def test_numbering_and_late_files_are_exact_on_many_wide_rows(spark):
    n = 40_000
    start = F.lit("2024-01-01").cast("timestamp_ntz")
    files = spark.range(n).select(
        F.col("id").alias("batch_id"),
        F.concat(F.lit("pos_"), "id").alias("file_name"),
        F.repeat(F.lit("Item,"), 60).alias("header_line"),
        # Each odd-numbered file comes an hour after the next one.
        (start + F.make_dt_interval(hours=F.col("id") + F.when(F.col("id") % 2 == 1, 2).otherwise(0))).alias("received_at"),
    )
    assert out_of_order_files(files).count() == n // 2 - 1
    numbered = number_in_order(files, "batch_id", "number")
    assert numbered.count() == n and numbered.filter("number <> batch_id + 1").isEmpty()
