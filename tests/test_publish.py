"""Publishing layers: rebuilds replace tables, and a failed test stops later layers."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brewledger.functions import partitions
from brewledger.operators.ingest import loaded_lines, prepare_lines, upsert_by_key, winning_lines
from brewledger.plans import jobs
from brewledger.plans.ingest_jobs import Feed, apply_all, ingest_into_table, ingest_one_file
from brewledger.plans.publish import Publisher
from brewledger.plans.warehouse import PublishedWarehouse, checked_refresh
from brewledger.schema import FEED_FILES_SCHEMA, FEED_LINES_SCHEMA, SALES_COLUMNS
from brewledger.sources.tables import SalesSources
from tests.builders import SAMPLE_CORRECTIONS, SAMPLE_SALES, corrections, fix, landed


def write_sources(spark, folder, sales, fixes):
    landed(spark, sales).write.parquet(os.path.join(folder, "landed"))
    corrections(spark, fixes).write.parquet(os.path.join(folder, "corrections"))
    return os.path.join(folder, "landed"), os.path.join(folder, "corrections")


def test_republishing_replaces_the_table(spark, scratch):
    publisher = Publisher(spark, os.path.join(scratch, "wh"))
    df = landed(spark, SAMPLE_SALES)
    publisher.table(df, "bronze", "sample_sales")
    table, rows = publisher.table(df, "bronze", "sample_sales")
    assert rows == 6 and table.count() == 6
    assert sorted(table.collect()) == sorted(df.collect())


def test_build_reports_every_relation(spark, scratch):
    landed_path, corr_path = write_sources(spark, scratch, SAMPLE_SALES, SAMPLE_CORRECTIONS)
    wh = PublishedWarehouse(spark, Publisher(spark, os.path.join(scratch, "wh")), landed_path, corr_path, fact_buckets=4)
    counts = wh.build()
    assert counts["bronze_sales"] == counts["clean_sales"] == counts["curated_sales"] == counts["fact_sales"] == 6
    assert counts["dim_item"] == 4 and counts["daily_sales"] == 6
    assert spark.catalog.tableExists("gold.fact_sales") and spark.catalog.tableExists("marts.daily_sales_by_item")


def test_failed_source_test_stops_later_layers(spark, scratch):
    duplicated = SAMPLE_SALES + [SAMPLE_SALES[0]]
    landed_path, corr_path = write_sources(spark, scratch, duplicated, SAMPLE_CORRECTIONS)
    wh = PublishedWarehouse(spark, Publisher(spark, os.path.join(scratch, "wh")), landed_path, corr_path)
    report = {r.test_name: (r.failures, r.status) for r in checked_refresh(wh).collect()}
    assert report["unique_landed_sales_transaction_id"] == (1, "fail")
    assert report["not_null_landed_sales_transaction_id"] == (0, "pass")
    assert report["unique_clean_sales_transaction_id"] == (None, "skipped")
    assert report["relationships_fact_sales_item_key"] == (None, "skipped")
    assert "curated_sales" not in wh.tables and "fact_sales" not in wh.tables
    assert len(report) == 24


def test_bucketed_landing_upsert_shuffles_only_the_feed(spark, scratch, small_dir):
    src = SalesSources(spark, small_dir)
    feed = Feed(src.feed_files, src.pos_batches)
    publisher = Publisher(spark, os.path.join(scratch, "wh"))
    first, rows = ingest_into_table(publisher, feed, "landing_test", "sales", seed=src.landed_sales, buckets=4, fresh=True)
    expected = sorted(apply_all(src.landed_sales, feed).collect())
    assert rows == len(expected) and sorted(first.collect()) == expected

    lines = prepare_lines(loaded_lines(feed.lines, feed.status()))
    winners = winning_lines(lines.repartition(4, "transaction_id")).select(*SALES_COLUMNS)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = upsert_by_key(spark.table("landing_test.sales"), winners)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Bucketed: true" in plan
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning(transaction_id" in line]) == 1

    replayed, _ = ingest_into_table(publisher, feed, "landing_test", "sales", buckets=4)
    assert sorted(replayed.collect()) == expected


def test_the_whole_flow_counts_no_table_again_that_it_has_written(spark, small_dir, monkeypatch):
    frame, counted, built = type(spark.range(0)), [], []
    count, build = frame.count, PublishedWarehouse.build
    monkeypatch.setattr(frame, "count", lambda df: counted.append(df.inputFiles()) or count(df))
    monkeypatch.setattr(PublishedWarehouse, "build", lambda wh: built.append(build(wh)))
    for _ in range(2):  # the second run replaces the first one's landing table
        jobs.feed_to_marts(spark, small_dir)
    assert counted and not [name for names in counted for name in names if "/v-" in name]
    landed_rows = count(spark.table("landing.landed_sales"))
    assert [(rows["bronze_sales"], rows["clean_sales"], rows["curated_sales"]) for rows in built] == 2 * [3 * (landed_rows,)]


def test_an_ingest_without_valid_files_keeps_the_sales(spark, scratch):
    files = spark.createDataFrame([(1, "1.csv", "item", None)], FEED_FILES_SCHEMA)
    feed = Feed(files, spark.createDataFrame([(1, 2, "S-01", *[None] * 7)], FEED_LINES_SCHEMA))
    publisher, seed = Publisher(spark, os.path.join(scratch, "wh")), landed(spark, SAMPLE_SALES)
    for options in ({"seed": seed, "fresh": True}, {}, {"buckets": 3}):
        table, rows = ingest_into_table(publisher, feed, "landing_test", "unchanged", **options)
        assert rows == 6 and sorted(table.collect(), key=str) == sorted(seed.collect(), key=str)


def test_a_failed_write_keeps_the_old_table(spark, scratch):
    publisher = Publisher(spark, os.path.join(scratch, "wh"))
    publisher.table(landed(spark, SAMPLE_SALES), "landing_test", "kept", bucket_by="transaction_id", buckets=3)
    broken = landed(spark, SAMPLE_SALES).withColumn("item", F.raise_error(F.lit("broken")).cast("string"))
    with pytest.raises(Exception, match="broken"):
        publisher.table(broken, "landing_test", "kept", bucket_by="transaction_id", buckets=3)
    assert spark.table("landing_test.kept").count() == 6 and publisher.bucket_count("landing_test", "kept") == 3


def test_one_file_at_a_time_into_a_lasting_table(spark, scratch, small_dir):
    src = SalesSources(spark, small_dir)
    feed = Feed(src.feed_files, src.pos_batches)
    publisher = Publisher(spark, os.path.join(scratch, "wh"))
    ids = [r.batch_id for r in feed.status().filter("status = 'loaded'").orderBy("batch_id").limit(2).collect()]
    rejected = feed.status().filter("status = 'missing_columns'").first()
    spark.sql("DROP TABLE IF EXISTS landing_test.one_by_one")
    if rejected:
        ingest_one_file(publisher, feed, rejected.batch_id, "landing_test", "one_by_one")
        assert not spark.catalog.tableExists("landing_test.one_by_one")
    for batch_id in ids:
        report = ingest_one_file(publisher, feed, batch_id, "landing_test", "one_by_one").first()
        assert (report.batch_id, report.status) == (batch_id, "loaded")
    both = Feed(feed.feed_files.filter(F.col("batch_id").isin(ids)), feed.lines)
    expected = apply_all(landed(spark, []), both)
    assert sorted(spark.table("landing_test.one_by_one").collect(), key=str) == sorted(expected.collect(), key=str)


@pytest.mark.parametrize("column, value", [("transaction_date", "junk"), ("quantity", "two"), ("price_per_unit", "x"), ("total_spent", "?")])
def test_a_bad_value_fails_the_build_even_under_a_correction(spark, scratch, column, value):
    row = dict(zip(SALES_COLUMNS, SAMPLE_SALES[0])) | {column: value}
    whole = fix("S-01", quantity=1, price="1", total="1", date=dt.date(2024, 1, 1))
    landed_path, corr_path = write_sources(spark, scratch, [tuple(row.values())], [whole])
    with pytest.raises(Exception):
        PublishedWarehouse(spark, Publisher(spark, os.path.join(scratch, "wh")), landed_path, corr_path).build()


def test_buckets_of_the_landing_table_do_not_grow_with_it(spark, scratch, small_dir, monkeypatch):
    src = SalesSources(spark, small_dir)
    feed, publisher = Feed(src.feed_files, src.pos_batches), Publisher(spark, scratch)
    fewest = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = src.landed_sales.count() + src.pos_batches.count()
    first, _ = ingest_into_table(publisher, feed, "landing_test", "growing", seed=src.landed_sales, fresh=True)
    assert publisher.bucket_count("landing_test", "growing") == fewest
    before = sorted(first.collect(), key=str)
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", rows // (8 * fewest))
    grown, _ = ingest_into_table(publisher, feed, "landing_test", "growing")
    assert publisher.bucket_count("landing_test", "growing") >= 8 * fewest
    assert sorted(grown.collect(), key=str) == before
