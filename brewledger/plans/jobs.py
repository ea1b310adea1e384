"""Jobs over a folder of source tables: each takes (spark, source_dir) and returns a DataFrame.

`source_dir` holds feed_files, pos_batches, landed_sales and sales_corrections
as Parquet.  Jobs that must write (the landing table, warehouse layers, quality
results) write into a new run folder under the session's spark.checkpoint.dir.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.functions.headers import extra_columns, missing_columns, normalized_titles
from brewledger.functions.partitions import dealt_by
from brewledger.functions.tokens import null_tokens as null_token_columns
from brewledger.operators import approx, changes, history, ingest, journeys, prices, profiles, quality, reports, summaries
from brewledger.operators.clean import clean_sales as clean_layer, scrub_sentinels as scrub
from brewledger.operators.curate import (
    attach_corrections,
    derive_total,
    overlay,
    overlay_column,
    total_provenance as provenance,
)
from brewledger.operators.star import label_dimension
from brewledger.plans import daily_refresh, ingest_jobs, item_history
from brewledger.plans.ingest_jobs import Feed
from brewledger.plans.landing import LandingStore
from brewledger.plans.publish import Publisher
from brewledger.plans.warehouse import PublishedWarehouse, Warehouse, checked_refresh as refresh, row_count_frame
from brewledger.plans.workspace import new_run_folder, shared_root
from brewledger.schema import KEY, MISSING_TOKENS, SALES_COLUMNS, TEXT_VALUE_COLUMNS
from brewledger.sources.tables import SalesSources, read_table


def _sources(spark: SparkSession, source_dir: str) -> SalesSources:
    return SalesSources(spark, source_dir)


def _feed(src: SalesSources) -> Feed:
    return Feed(src.feed_files, src.pos_batches)


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    src = _sources(spark, source_dir)
    return Warehouse(src.landed_sales, src.sales_corrections)


def _dealt_warehouse(spark: SparkSession, source_dir: str) -> tuple[Warehouse, int]:
    """A warehouse whose sales are dealt out by transaction_id to tasks of bounded size, and the number of landed rows."""
    src = _sources(spark, source_dir)
    rows = src.landed_sales.count()
    return Warehouse(dealt_by(src.landed_sales, KEY, rows=rows), src.sales_corrections), rows


# --- ingestion -------------------------------------------------------------


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feed file's header as the list of normalised column names."""
    ff = _sources(spark, source_dir).feed_files
    return ff.select("batch_id", normalized_titles(F.col("header_line")).alias("columns"))


def required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and surplus column names of each feed file's header."""
    ff = _sources(spark, source_dir).feed_files
    titles = normalized_titles(F.col("header_line"))
    return ff.select(
        "batch_id",
        missing_columns(titles).alias("missing"),
        extra_columns(titles).alias("extra"),
        (F.size(missing_columns(titles)) == 0).alias("ok"),
    )


def invalid_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines whose key is missing, blank or a missing-value token."""
    return ingest.invalid_keys(_sources(spark, source_dir).pos_batches)


def null_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw feed with empty cells and missing-value tokens as NULL."""
    lines = _sources(spark, source_dir).pos_batches
    return null_token_columns(lines, MISSING_TOKENS, SALES_COLUMNS).select("batch_id", "line_no", *SALES_COLUMNS)


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last line of every key within each feed file."""
    lines = _sources(spark, source_dir).pos_batches.select("batch_id", "line_no", *SALES_COLUMNS)
    return ingest.latest_per_key(lines)


def upsert_first_valid_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing table after upserting the first valid, non-empty feed file."""
    src = _sources(spark, source_dir)
    return ingest_jobs.upsert_first_valid_file(src.landed_sales, _feed(src))


def ingest_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every valid feed file and write the final landing table, bucketed by key."""
    src = _sources(spark, source_dir)
    publisher = Publisher(spark, new_run_folder(spark, "ingest_batches"))
    table, _ = ingest_jobs.ingest_into_table(
        publisher, _feed(src), "landing", "landed_sales", seed=src.landed_sales, fresh=True
    )
    return table


def ingest_one_file(
    spark: SparkSession, source_dir: str, batch_id: int | None = None, table: str | None = None
) -> DataFrame:
    """Ingest one feed file (by default the first) and report its outcome.

    `table` names the landing table in the `landing` database that successive
    runs share.  The first run creates it from landed_sales.  Without a name the run gets a table of its own.
    """
    src = _sources(spark, source_dir)
    if batch_id is None:
        batch_id = ingest_jobs.first_batch_id(src.feed_files)
    publisher = Publisher(spark, f"{shared_root(spark)}/brewledger/landing")
    name = table or f"one_file_{uuid.uuid4().hex}"
    return ingest_jobs.ingest_one_file(publisher, _feed(src), batch_id, "landing", name, seed=src.landed_sales)


def scheduled_ingest_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the feed month by month into one lasting landing table; one row per run with what it added and updated."""
    src = _sources(spark, source_dir)
    root = new_run_folder(spark, "scheduled_ingest_runs")
    return ingest_jobs.run_monthly_ingests(
        Publisher(spark, root), _feed(src), "landing", f"scheduled_{uuid.uuid4().hex}", root + "/inbox"
    )


def sale_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version each sale had in the landing table, and the feed files that brought and replaced it."""
    src = _sources(spark, source_dir)
    feed = _feed(src)
    lines = ingest.loaded_lines(feed.lines, feed.status())
    return history.sale_versions(src.landed_sales, ingest.prepare_lines(lines))


def bucket_upsert_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bucketed landing table after the whole feed was ingested into it twice; the replay changes nothing."""
    src = _sources(spark, source_dir)
    publisher = Publisher(spark, new_run_folder(spark, "bucket_upsert_replay"))
    target = ("landing", f"replayed_{uuid.uuid4().hex}")
    ingest_jobs.ingest_into_table(publisher, _feed(src), *target, seed=src.landed_sales)
    return ingest_jobs.ingest_into_table(publisher, _feed(src), *target)[0]


def resume_ingest_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop an ingest after the median file, restart it, and return the landing table."""
    src = _sources(spark, source_dir)
    feed = _feed(src)
    root = new_run_folder(spark, "resume_ingest")
    landed_path = f"{source_dir.rstrip('/')}/landed_sales.parquet"
    stop = feed.feed_files.select(F.percentile("batch_id", 0.5).alias("m")).first().m
    median = feed.feed_files.filter(F.col("batch_id") <= stop).agg(F.max("batch_id")).first()[0]
    first_run = LandingStore(spark, root, landed_path)
    ingest_jobs.resumable_ingest(first_run, feed, stop_after_batch=median)
    restarted = LandingStore(spark, root, landed_path)
    ingest_jobs.resumable_ingest(restarted, feed)
    return restarted.materialize(root + "/landed_sales")


def batch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed file: lines, distinct keys, outcome, inserted and updated keys."""
    src = _sources(spark, source_dir)
    return ingest_jobs.batch_summary(src.landed_sales, _feed(src))


def quarantine_rejected_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of rejected feed files with the reason, written to their own table."""
    src = _sources(spark, source_dir)
    publisher = Publisher(spark, new_run_folder(spark, "quarantine"))
    table, _ = publisher.table(ingest_jobs.rejected_lines(_feed(src)), "quarantine", "rejected_lines")
    return table


def upsert_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each key the ingest touches: insert, update with changed columns, or same."""
    src = _sources(spark, source_dir)
    return ingest_jobs.upsert_change_log(src.landed_sales, _feed(src))


def repeated_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines repeated exactly, with copies and the number of files holding them."""
    lines = _sources(spark, source_dir).pos_batches
    return (
        lines.groupBy(*SALES_COLUMNS)
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("copies"),
            F.count_distinct("batch_id").cast(T.LongType()).alias("files"),
        )
        .filter(F.col("copies") > 1)
    )


def near_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored keys that are one sale key apart from white space and case."""
    landed = _sources(spark, source_dir).landed_sales
    return profiles.spelling_groups(profiles.colliding_rows(landed.select(KEY), KEY), KEY).select(
        F.col("normalized").alias("norm_key"),
        F.size("spellings").cast(T.LongType()).alias("spellings"),
        F.col("spellings").alias("keys"),
    )


def bronze_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing table exposed unchanged as the bronze view."""
    publisher = Publisher(spark, new_run_folder(spark, "bronze"))
    publisher.register("sources", "landed_sales", f"{source_dir.rstrip('/')}/landed_sales.parquet")
    cols = ", ".join(f"`{c}`" for c in SALES_COLUMNS)
    return publisher.view(f"SELECT {cols} FROM `sources`.`landed_sales`", "bronze", "bronze_sales")


def publish_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the landing table twice as bronze.landed_sales and read it back."""
    landed = _sources(spark, source_dir).landed_sales
    publisher = Publisher(spark, new_run_folder(spark, "publish"))
    publisher.table(landed, "bronze", "landed_sales")
    table, _ = publisher.table(landed, "bronze", "landed_sales")
    return table


# --- warehouse layers ------------------------------------------------------


def scrub_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing table with exact ERROR and UNKNOWN nulled in the value columns."""
    return scrub(_sources(spark, source_dir).landed_sales.select(*SALES_COLUMNS))


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed clean layer."""
    return _warehouse(spark, source_dir).clean_sales


def correction_overlay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean layer with non-NULL correction values overlaid column by column."""
    wh = _warehouse(spark, source_dir)
    return overlay(wh.clean_sales, wh.corrections)


def total_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale's derived total."""
    wh = _warehouse(spark, source_dir)
    j = attach_corrections(wh.clean_sales, wh.corrections)
    total = derive_total(
        F.col("_fix_total_spent"), F.col("total_spent"), overlay_column("quantity"), overlay_column("price_per_unit")
    )
    return j.select(KEY, total.alias("total_spent"))


def total_provenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each sale's total came from."""
    wh = _warehouse(spark, source_dir)
    j = attach_corrections(wh.clean_sales, wh.corrections)
    reconciled, source = provenance(F.col("_fix_total_spent"), F.col("total_spent"))
    return j.select(KEY, reconciled.alias("is_total_reconciled"), source.alias("total_spent_source"))


def curated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated layer."""
    return _warehouse(spark, source_dir).curated_sales


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_date


def dim_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_item


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_location


def dim_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_payment_method


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).fact_sales


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).daily_sales


def daily_sales_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).daily_sales_by_item


def daily_sales_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).daily_sales_by_location


def daily_sales_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).daily_sales_by_payment


def _published(spark: SparkSession, source_dir: str, job: str) -> PublishedWarehouse:
    d = source_dir.rstrip("/")
    publisher = Publisher(spark, new_run_folder(spark, job))
    return PublishedWarehouse(spark, publisher, f"{d}/landed_sales.parquet", f"{d}/sales_corrections.parquet")


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all twelve relations and report each one's row count."""
    wh = _published(spark, source_dir, "warehouse_build")
    return row_count_frame(spark, wh.build())


def checked_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh layer by layer, stopping before later layers when a data test fails."""
    return refresh(_published(spark, source_dir, "checked_refresh"))


def feed_to_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest every feed file, rebuild and test the warehouse, return the daily mart.

    The landing table is published bucketed by transaction_id, and the
    warehouse's bronze and clean views read it directly.
    """
    src = _sources(spark, source_dir)
    root = new_run_folder(spark, "feed_to_marts")
    _, landed_rows = ingest_jobs.ingest_into_table(
        Publisher(spark, root + "/landing"), _feed(src), "landing", "landed_sales", seed=src.landed_sales, fresh=True
    )
    wh = PublishedWarehouse(
        spark,
        Publisher(spark, root + "/warehouse"),
        None,
        f"{source_dir.rstrip('/')}/sales_corrections.parquet",
        landed_table="`landing`.`landed_sales`",
        landed_rows=landed_rows,
    )
    wh.build()
    wh.publish_test_results(quality.DECLARED_TESTS)
    return wh.tables["daily_sales"].orderBy(F.col("sales_date").asc_nulls_last())


# --- reports ---------------------------------------------------------------


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return reports.monthly_sales(wh.fact_sales, wh.dim_date, proven_small=wh.dims_small)


def weekday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return reports.weekday_sales(wh.fact_sales, wh.dim_date, proven_small=wh.dims_small)


def location_payment_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return reports.location_payment_matrix(
        wh.fact_sales, wh.dim_location, wh.dim_payment_method, proven_small=wh.dims_small
    )


def top_items_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return reports.top_items_per_month(wh.fact_sales, wh.dim_date, wh.dim_item, proven_small=wh.dims_small)


def na_token_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.token_profile(_sources(spark, source_dir).pos_batches)


def sentinel_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.sentinel_profile(_sources(spark, source_dir).landed_sales)


def silver_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.column_profile(_warehouse(spark, source_dir).clean_sales)


def label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, payment methods and locations stored in several spellings."""
    return profiles.label_spellings(_warehouse(spark, source_dir).curated_sales, TEXT_VALUE_COLUMNS)


def total_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.total_mismatches(_warehouse(spark, source_dir).curated_sales)


def revenue_by_total_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_total_source(_warehouse(spark, source_dir).curated_sales)


def missing_sales_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.missing_days(_warehouse(spark, source_dir).dim_date)


def item_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.item_price_history(_warehouse(spark, source_dir).curated_sales)


def sales_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return reports.sales_wide(
        wh.fact_sales, wh.dim_date, wh.dim_item, wh.dim_payment_method, wh.dim_location, proven_small=wh.dims_small
    )


def correction_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return reports.correction_audit(wh.clean_sales, wh.corrections)


def fact_duplicate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_fact_rows(_warehouse(spark, source_dir).fact_sales)


def untrimmed_key_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    dims = {"item": wh.dim_item, "payment_method": wh.dim_payment_method, "location": wh.dim_location}
    return reports.untrimmed_key_misses(wh.curated_sales, dims, proven_small=wh.dims_small)


def unknown_member_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unknown_member_revenue(_warehouse(spark, source_dir).fact_sales)


def mart_revenue_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    wh.fact_sales = wh.fact_sales.checkpoint()  # all four marts read the fact
    return reports.mart_consistency(
        wh.daily_sales, wh.daily_sales_by_item, wh.daily_sales_by_location, wh.daily_sales_by_payment
    )


def surrogate_key_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item keys that change when the warehouse is rebuilt after the feed is ingested."""
    src = _sources(spark, source_dir)
    before = Warehouse(src.landed_sales, src.sales_corrections).curated_sales
    after_landed = ingest_jobs.apply_all(src.landed_sales, _feed(src))
    after = Warehouse(after_landed, src.sales_corrections).curated_sales
    return reports.key_changes(
        label_dimension(before, "item"), label_dimension(after, "item"), "item_key", "item_name"
    )


def out_of_order_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed files received after a higher-numbered file, whose lines that file overrides."""
    return reports.out_of_order_files(_sources(spark, source_dir).feed_files)


def correction_effect_on_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and transactions with and without the manual corrections."""
    src = _sources(spark, source_dir)
    corrected = Warehouse(src.landed_sales, src.sales_corrections)
    uncorrected = Warehouse(src.landed_sales, spark.createDataFrame([], src.sales_corrections.schema))
    return reports.compare_daily(uncorrected.daily_sales, corrected.daily_sales)


def ingest_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per sales day before and after the ingest, explained by new and by changed sales."""
    src = _sources(spark, source_dir)
    ingested = ingest_jobs.apply_all(src.landed_sales, _feed(src))
    before, after = (Warehouse(t, src.sales_corrections).curated_sales for t in (src.landed_sales, ingested))
    return changes.revenue_bridge(before, after)


def propose_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing quantities and unit prices that a sale's other figures determine, for people to approve."""
    return changes.proposed_corrections(_warehouse(spark, source_dir).curated_sales)


def _valid_lines(src: SalesSources) -> DataFrame:
    feed = _feed(src)
    return ingest.prepare_lines(ingest.loaded_lines(feed.lines, feed.status()))


def corrections_over_newer_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrections that still override a different value sent after they were entered."""
    src = _sources(spark, source_dir)
    newest = ingest.winning_lines(_valid_lines(src))
    cleaned = clean_layer(newest.select(*SALES_COLUMNS)).join(newest.select(KEY, "batch_id"), KEY)
    return changes.overridden_news(src.sales_corrections, cleaned, src.feed_files)


def key_spelling_collisions_in_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines that would land as a separate sale only because their key is spelled differently."""
    src = _sources(spark, source_dir)
    return changes.spelling_collisions(_valid_lines(src), src.landed_sales)


def orphan_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return reports.orphan_corrections(src.sales_corrections, src.landed_sales)


def corrections_by_author(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return reports.corrections_by_author(src.sales_corrections, src.landed_sales)


# --- prices ----------------------------------------------------------------


def item_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The item dimension with lasting keys and dated prices, built month by month; the last month twice, which changes nothing."""
    root = new_run_folder(spark, "item_dimension_history")
    publisher, name = Publisher(spark, root + "/tables"), f"dim_item_history_{uuid.uuid4().hex}"
    curated = _warehouse(spark, source_dir).curated_sales
    return item_history.build_months(publisher, curated, "gold", name, root + "/prices", again=1)


def price_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with the price last charged for its item."""
    wh, rows = _dealt_warehouse(spark, source_dir)
    return prices.price_in_force(wh.curated_sales, rows)


def location_price_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which two locations charged different prices for the same item."""
    periods = prices.price_periods(_warehouse(spark, source_dir).curated_sales)
    return prices.location_price_gaps(periods.checkpoint())  # a row per change of price


# --- kept current ------------------------------------------------------------


def refresh_touched_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily mart after the newest feed file was ingested, with only the days renewed that it touched."""
    src = _sources(spark, source_dir)
    root = new_run_folder(spark, "refresh_touched_days")
    return daily_refresh.ingest_newest_file(
        Publisher(spark, root + "/tables"), src.landed_sales, _feed(src), src.sales_corrections,
        "landing", f"refreshed_{uuid.uuid4().hex}", root + "/daily_sales",
    )


def sales_counts_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct sales of every period and location, from stored summaries of each day."""
    wh = _warehouse(spark, source_dir)
    folder = new_run_folder(spark, "sales_counts_any_period")
    summaries.daily_summaries(wh.fact_sales, wh.dim_date, wh.dims_small).write.parquet(folder)
    return summaries.sales_counts(spark.read.parquet(folder))


def completed_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who went from sign-up through view and click to purchase without an error in between."""
    return journeys.completed_journeys(read_table(spark, source_dir, "events"))


# --- data tests ------------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return quality.null_counts(wh.relations(), quality.DECLARED_TESTS)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, _ = _dealt_warehouse(spark, source_dir)  # every large relation is grouped by this key
    return quality.repeated_values(wh.relations(), quality.DECLARED_TESTS)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    wh.fact_sales = wh.fact_sales.checkpoint()  # each of the four tests reads the fact
    return quality.orphan_keys(wh.relations(), quality.DECLARED_TESTS, parents_small=wh.dims_small)


def check_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_corrections(_sources(spark, source_dir).sales_corrections)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return quality.failure_counts(wh.relations(), quality.DECLARED_TESTS, parents_small=wh.dims_small)


# --- estimates -------------------------------------------------------------


def approx_daily_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return approx.approx_daily_transactions(wh.fact_sales, wh.dim_date, proven_small=wh.dims_small)


def approx_ticket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return approx.approx_ticket_quantiles(wh.fact_sales, wh.dim_item, proven_small=wh.dims_small)


def approx_top_items(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return approx.heavy_items(wh.fact_sales, wh.dim_item, proven_small=wh.dims_small)


