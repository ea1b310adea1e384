"""Day-wise renewal of the daily mart, period counts from stored summaries, and users' journeys."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from brewledger.operators.journeys import completed_journeys
from brewledger.operators.summaries import daily_summaries, sales_counts
from brewledger.plans import daily_refresh
from brewledger.plans.daily_refresh import DayStore, ingest_newest_file
from brewledger.plans.ingest_jobs import Feed, apply_all
from brewledger.plans.publish import Publisher
from brewledger.plans.warehouse import Warehouse
from brewledger.schema import FEED_FILES_SCHEMA, FEED_LINES_SCHEMA, LABEL_DIMENSIONS, SALES_COLUMNS
from tests.builders import corrections, fix, landed

HEADER = ",".join(SALES_COLUMNS)


def sale(key, total="4.00", date="2024-05-01", item="Chai"):
    return (key, item, "2", "2.00", total, "Cash", "Patio", date)


def test_only_touched_days_are_renewed(spark, scratch):
    stored = [sale("A", date="2024-05-01"), sale("B", date="2024-05-02"), sale("C", date="2024-05-03"),
              sale("D", date=None), sale("E", date="2024-05-05"), sale("G", date="2024-05-06")]
    lines = [
        (1, 2, *sale("A", total="9.00")),
        (2, 2, *sale("A", total="9.00")),  # the same again: touches no day
        (2, 3, *sale("B", total="5.00", date="2024-05-02")),  # another total
        (2, 4, *sale("C", date="2024-05-04")),  # moves; its old day is left without sales
        (2, 5, *sale("F", date="ERROR")),  # a new undated sale
        (2, 6, *sale("G", total="1.00", date="2024-05-06")),  # overruled by a correction
        (3, 2, *sale("", total="7.00")),  # a file without a valid key
    ]
    stamp = dt.datetime(2024, 6, 1)
    feed = Feed(
        spark.createDataFrame([(b, f"{b}.csv", HEADER, stamp) for b in (1, 2, 3)], FEED_FILES_SCHEMA),
        spark.createDataFrame([dict(zip(["batch_id", "line_no", *SALES_COLUMNS], row)) for row in lines], FEED_LINES_SCHEMA),
    )
    fixes = corrections(spark, [fix("G", total="4.00")])
    publisher = Publisher(spark, scratch + "/tables")
    got = ingest_newest_file(publisher, landed(spark, stored), feed, fixes, "landing", "days_made", scratch + "/mart").collect()
    assert {r.sales_date and r.sales_date.day for r in got if r.refreshed} == {2, 4, None}
    want = Warehouse(apply_all(landed(spark, stored), feed), fixes).daily_sales.collect()
    assert sorted([tuple(r)[:-1] for r in got], key=str) == sorted(map(tuple, want), key=str)
    assert 3 not in {r.sales_date and r.sales_date.day for r in got}
    spark.sql("DROP TABLE landing.days_made")


def test_a_renewal_sums_up_only_the_sales_sent(spark, scratch, monkeypatch):
    """Made-up sales, one of them stored twice and some named like the unknown item, which counts them twice."""
    unknown = LABEL_DIMENSIONS["item"][2]
    stored = [sale(f"K{n}", date=f"2024-05-0{n % 4 + 1}", item=unknown if n % 3 else "Chai") for n in range(30)] + [sale("K1", date="2024-05-02")]
    sent = [(1, 2, *sale("K1", total="7.00", date="2024-05-03", item=unknown)), (1, 3, *sale("K2", total=None, date=None)), (1, 4, *sale("N", date="2024-05-09"))]
    feed = Feed(
        spark.createDataFrame([(1, "1.csv", HEADER, dt.datetime(2024, 6, 1))], FEED_FILES_SCHEMA),
        spark.createDataFrame([dict(zip(["batch_id", "line_no", *SALES_COLUMNS], row)) for row in sent], FEED_LINES_SCHEMA),
    )
    seen, fixes = [], corrections(spark, [])

    class Counted(Warehouse):
        def __init__(self, sales, fixed):
            seen.append(sales.count())
            super().__init__(sales, fixed)

    monkeypatch.setattr(daily_refresh, "Warehouse", Counted)
    got = ingest_newest_file(
        Publisher(spark, scratch + "/tables"), landed(spark, stored), feed, fixes, "landing", "sums_sent", scratch + "/mart"
    ).collect()
    assert max(seen) == 31 and all(n <= 4 for n in seen[1:])
    want = Warehouse(apply_all(landed(spark, stored), feed), fixes).daily_sales.collect()
    assert sorted([tuple(r)[:-1] for r in got], key=str) == sorted(map(tuple, want), key=str)
    assert {r.sales_date and r.sales_date.day for r in got if r.refreshed} == {2, 3, 9, None}


def test_unfinished_renewal_is_not_seen(spark, scratch):
    store = DayStore(spark, scratch)
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(day, 1)], "sales_date date, n int")
    store.renew(rows, rows)
    rows.withColumn("n", F.lit(2)).withColumn("version", F.lit(2)).write.mode("append").parquet(store.rows)  # stopped before its commit
    assert [r.n for r in store.current().collect()] == [1]


def test_period_counts(spark):
    """Made-up fact rows; some sales appear at two locations or on two days."""
    days = [(20240131, dt.date(2024, 1, 31), "No"), (20240201, dt.date(2024, 2, 1), "No"), (-1, None, "Yes")]
    dates = spark.createDataFrame(days, "date_key int, full_date date, is_unknown string")
    fact = spark.range(30_000).select(
        F.concat(F.lit("T"), F.col("id") % 20_000).alias("transaction_id"),
        F.element_at(F.array(F.lit(20240131), F.lit(20240201), F.lit(-1)), (F.col("id") % 3 + 1).cast("int")).alias("date_key"),
        F.when(F.col("id") < 50, 7).otherwise(F.col("id") % 2 - 1).cast("bigint").alias("location_key"),
    )
    got = {tuple(r)[:3]: r.est_transactions for r in sales_counts(daily_summaries(fact, dates)).collect()}
    dated = fact.join(dates, "date_key")
    want = {}
    for period in ("day", "month", "quarter", "year", "all"):
        start = {"day": F.col("full_date"), "all": F.lit(None).cast("date")}.get(period, F.trunc("full_date", period))
        for place in (F.col("location_key"), F.lit(None).cast("bigint")):
            rows = dated if period == "all" else dated.where("full_date is not null")
            for r in rows.groupBy(start.alias("s"), place.alias("l")).agg(F.count_distinct("transaction_id").alias("n")).collect():
                want[period, r.s, r.l] = r.n
    assert set(got) == set(want)
    for key, n in want.items():
        assert got[key] == n if n < 100 else abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("steps", [("signup", "view", "click", "purchase"), ("view", "view")])
def test_journeys_equal_a_walk_through_each_user(spark, steps):
    random.seed(11)
    start = dt.datetime(2024, 1, 1, 20)
    kinds = ["signup", "view", "click", "purchase", "error", "other", None]
    events = [
        (random.choice([1, 2, 3, 4, None]), random.randint(1, 50), random.choice([None] + [start + dt.timedelta(hours=h) for h in range(90)]),
         random.choices(kinds, [4, 4, 4, 4, 1, 2, 1])[0])
        for _ in range(900)
    ]
    waiting, want = {}, {}
    for user, ts, _, kind in sorted({(u, t, i, k) for u, i, t, k in events if u and t and k}):
        at = waiting.get(user, 0)
        if kind == steps[at]:
            at += 1
            if at == len(steps):
                at, (done, first) = 0, want.get(user, (0, ts))
                want[user] = (done + 1, first)
        elif kind == "error":
            at = 0
        waiting[user] = at
    table = spark.createDataFrame(events + events[:30], "user_id long, event_id long, ts timestamp_ntz, event_type string")
    assert {r.user_id: tuple(r)[1:] for r in completed_journeys(table, steps).collect()} == want
