"""Versions of sales, scheduled ingest runs and entered corrections, on rows worked out by hand."""

import datetime as dt
import os

from pyspark.sql import functions as F

from brewledger.operators.history import sale_versions
from brewledger.plans.corrections_entry import enter_corrections
from brewledger.plans.ingest_jobs import Feed, run_monthly_ingests
from brewledger.plans.publish import Publisher
from brewledger.schema import CORRECTIONS_SCHEMA, FEED_FILES_SCHEMA, FEED_LINES_SCHEMA, SALES_COLUMNS
from tests.builders import landed

HEADER = ",".join(SALES_COLUMNS)


def _lines(spark, *sent):
    return spark.createDataFrame([(b, n, key, item, *[None] * 6) for b, n, key, item in sent], FEED_LINES_SCHEMA)


def test_versions_start_only_with_a_change(spark):
    table = landed(spark, [("A", "Tea", *[None] * 6), ("B", None, *[None] * 6)])
    lines = _lines(spark, (1, 2, "A", "Tea"), (2, 2, "A", "Pie"), (2, 3, "A", None), (3, 2, "A", None), (4, 2, "A", "Tea"), (5, 2, "C", "Jam"))
    got = sale_versions(table, lines).select("transaction_id", "version", "item", "from_batch", "to_batch").collect()
    assert sorted(map(tuple, got), key=str) == [
        ("A", 1, "Tea", None, 2), ("A", 2, None, 2, 4), ("A", 3, "Tea", 4, None), ("B", 1, None, None, None), ("C", 1, "Jam", 5, None),
    ]


def test_a_later_run_wins_over_a_higher_batch_id(spark, scratch):
    months = {9: dt.datetime(2024, 1, 5), 1: dt.datetime(2024, 2, 1), 2: dt.datetime(2024, 2, 29, 23), 3: dt.datetime(2023, 12, 31)}
    files = spark.createDataFrame(
        [(b, f"{b}.csv", "item" if b == 3 else HEADER, at) for b, at in months.items()], FEED_FILES_SCHEMA
    )
    lines = _lines(spark, (9, 2, "A", "old"), (9, 3, "B", "kept"), (1, 2, "A", "new"), (2, 2, "C", "added"), (3, 2, "D", "refused"))
    spark.sql("DROP TABLE IF EXISTS landing_test.monthly")
    publisher = Publisher(spark, os.path.join(scratch, "wh"))
    log = run_monthly_ingests(publisher, Feed(files, lines), "landing_test", "monthly", os.path.join(scratch, "inbox"))
    assert sorted(map(tuple, log.collect())) == [
        (dt.date(2023, 12, 1), 1, 0, 0, 0, 0), (dt.date(2024, 1, 1), 1, 1, 2, 0, 2), (dt.date(2024, 2, 1), 2, 2, 1, 1, 3),
    ]
    table = spark.table("landing_test.monthly").select("transaction_id", "item")
    assert sorted(map(tuple, table.collect())) == [("A", "new"), ("B", "kept"), ("C", "added")]


def test_a_corrections_file_is_entered_whole_or_not_at_all(spark, scratch):
    publisher = Publisher(spark, os.path.join(scratch, "wh"))
    spark.sql("DROP TABLE IF EXISTS corrections_test.entered")
    untimed = [c for c in CORRECTIONS_SCHEMA.names if c != "corrected_at"]

    def enter(name, columns, *rows):
        path = os.path.join(scratch, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join([",".join(columns), *[",".join(row.get(c, "") for c in columns) for row in rows]]) + "\n")
        return enter_corrections(publisher, path, "corrections_test", "entered", dt.datetime(2024, 5, 6))

    ada = {"corrected_by": "ada"}
    stamped = ada | {"corrected_at": "2024-01-01 00:00:00"}
    assert enter("bad.csv", untimed, {"transaction_id": "A"}, ada, {"transaction_id": "B"} | ada, {"transaction_id": "B"} | ada) == [
        "transaction_id is missing", "corrected_by is missing", "transaction_id is repeated in the file",
    ]
    assert not spark.catalog.tableExists("corrections_test.entered")
    assert enter("first.csv", untimed, {"transaction_id": "A", "quantity": "2"} | ada) == []
    assert enter("again.csv", CORRECTIONS_SCHEMA.names, {"transaction_id": "A"} | stamped, {"transaction_id": "B"} | stamped) == [
        "transaction_id is already corrected"
    ]
    assert enter("untimely.csv", CORRECTIONS_SCHEMA.names, {"transaction_id": "B"} | ada) == ["corrected_at is missing"]
    assert enter("second.csv", CORRECTIONS_SCHEMA.names, {"transaction_id": "B"} | stamped) == []
    table = spark.table("corrections_test.entered").orderBy("transaction_id")
    assert [tuple(r) for r in table.select("transaction_id", "quantity", "corrected_at").collect()] == [
        ("A", 2, dt.datetime(2024, 5, 6)), ("B", None, dt.datetime(2024, 1, 1)),
    ]
    assert table.filter(F.col("corrected_by") != "ada").isEmpty()


def test_small_runs_do_not_rewrite_a_large_table(spark, scratch):
    """Made-up sales: a large first month, small later ones that change, add and repeat sales, and a large last one."""
    months = [dt.datetime(2024, m, 3) for m in range(1, 7)]
    files = spark.createDataFrame([(b, f"{b}.csv", HEADER, at) for b, at in enumerate(months)], FEED_FILES_SCHEMA)
    first = [(0, n, f"K{n}", "old") for n in range(40)]
    later = [(1, 1, "K1", "new"), (1, 2, "X", "added"), (2, 1, "K1", None), (2, 2, "X", "again"), (2, 3, "K2", "new"), (3, 1, "Y", "added")]
    last = [(4, n, f"K{n}", "last") for n in range(3, 33)]
    lines = _lines(spark, *first, *later, *last, (5, 1, "Y", "end"), (5, 2, "Z", "end"))
    publisher, written = Publisher(spark, os.path.join(scratch, "wh")), []
    write = publisher.table
    publisher.table = lambda *args, **options: written.append(args[2]) or write(*args, **options)
    log = run_monthly_ingests(publisher, Feed(files, lines), "landing_test", "large", os.path.join(scratch, "inbox"))
    assert [tuple(r)[3:] for r in log.orderBy("run_month").collect()] == [(40, 0, 40), (1, 1, 41), (0, 3, 41), (1, 0, 42), (0, 30, 42), (1, 1, 43)]
    assert len(written) == 2  # the first month and the large one
    want = {key: item for _, _, key, item in [*first, *later, *last]} | {"Y": "end", "Z": "end"}
    got = spark.table("landing_test.large").select("transaction_id", "item").collect()
    assert len(got) == 43 and dict(map(tuple, got)) == want


def test_small_runs_are_counted_together(spark, scratch, monkeypatch):
    """Made-up sales: a large first month, then small ones; later on, two more months reach the same table."""
    months = [dt.datetime(2024, m, 3) for m in range(1, 8)]
    files = spark.createDataFrame([(b, f"{b}.csv", HEADER, at) for b, at in enumerate(months)], FEED_FILES_SCHEMA)
    later = [(1, 1, "K1", None), (1, 2, "X", None), (2, 1, "X", None), (2, 2, "Y", None), (2, 3, "Y", None), (4, 1, "Z", None)]
    lines = _lines(spark, *[(0, n, f"K{n}", "old") for n in range(40)], *later, (5, 1, "Z", None), (5, 2, "V", None), (6, 1, "V", None))
    publisher, frame, passes = Publisher(spark, os.path.join(scratch, "wh")), type(spark.range(0)), []
    for action in ("count", "collect"):
        run = getattr(frame, action)
        monkeypatch.setattr(frame, action, lambda df, run=run: passes.extend([1] * any("/v-" in f for f in df.inputFiles())) or run(df))

    def ingest(which):
        feed = Feed(files.filter(which), lines.filter(which))
        log = run_monthly_ingests(publisher, feed, "landing_test", "counted", os.path.join(scratch, f"inbox-{len(passes)}"))
        return [tuple(r)[1:] for r in log.orderBy("run_month").collect()]

    spark.sql("DROP VIEW IF EXISTS landing_test.counted")
    assert ingest("batch_id < 5") == [(1, 1, 40, 0, 40), (1, 1, 1, 1, 41), (1, 1, 1, 1, 42), (1, 0, 0, 0, 42), (1, 1, 1, 0, 43)]
    assert len(passes) == 1  # over the stored sales, for all runs
    assert ingest("batch_id >= 5") == [(1, 1, 1, 1, 44), (1, 1, 0, 1, 44)]
    assert len(passes) == 2
