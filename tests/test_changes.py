"""Revenue bridges, proposed corrections, hidden news and colliding keys on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from brewledger.operators import changes
from brewledger.plans.warehouse import Warehouse
from brewledger.schema import FEED_FILES_SCHEMA, FEED_LINES_SCHEMA
from tests.builders import STAMP, corrections, fix, landed


def _curated(spark, *sales):
    rows = [(key, "Tea", quantity, price, total, "Cash", "Patio", date) for key, quantity, price, total, date in sales]
    return Warehouse(landed(spark, rows), corrections(spark, [])).curated_sales


def test_revenue_bridge_adds_up(spark):
    before = _curated(spark, ("A", "1", "1", "5", "2024-01-01"), ("B", "1", "1", "3", None), ("C", "1", "1", "2", "2024-01-03"))
    after = _curated(
        spark, ("A", "1", "1", "6", "2024-01-02"), ("B", "1", "1", "3", None), ("C", "1", "1", "2", "2024-01-03"), ("D", "1", "1", "9", None)
    )
    got = {r.sales_date: tuple(float(v) for v in r[1:]) for r in changes.revenue_bridge(before, after).collect()}
    assert got == {
        dt.date(2024, 1, 1): (5, 0, -5, 0), dt.date(2024, 1, 2): (0, 0, 6, 6),
        dt.date(2024, 1, 3): (2, 0, 0, 2), None: (3, 9, 0, 12),
    }


def test_only_exact_answers_are_proposed(spark):
    curated = _curated(
        spark, ("A", None, "2.50", "7.50", None), ("B", None, "2.50", "7.00", None), ("C", "4", None, "1.00", None),
        ("D", "3", None, "1.00", None), ("E", None, None, "1.00", None), ("F", "2", "1", "2", None), ("G", None, "0", "2", None),
    )
    got = {r.transaction_id: (r.quantity, r.price_per_unit) for r in changes.proposed_corrections(curated).collect()}
    assert got == {"A": (3, None), "C": (None, Decimal("0.2500"))}


def test_corrections_that_hide_newer_values(spark):
    newest = _curated(spark, ("A", "2", "1.00", "2.00", None), ("B", "2", "1.00", "2.00", None)).selectExpr("*", "7L AS batch_id")
    fixes = corrections(spark, [fix("A", item="Cake", quantity=2, price="1"), fix("B", item="Cake", at=dt.datetime(2025, 1, 1))])
    arrived = dt.datetime(2024, 6, 1)
    files = spark.createDataFrame([(7, "f.csv", "", arrived)], FEED_FILES_SCHEMA)
    got = [tuple(r) for r in changes.overridden_news(fixes, newest, files).collect()]
    assert got == [("A", "item", "Cake", "Tea", STAMP, 7, arrived)]


def test_keys_that_collide_with_earlier_spellings(spark):
    table = landed(spark, [("TXN_1", *[None] * 7)])
    keys = [(1, 2, "txn_1"), (1, 3, "TXN_1"), (1, 4, "new"), (1, 5, "NEW"), (2, 2, " New"), (2, 3, "txn_1")]
    lines = spark.createDataFrame([(b, n, k, *[None] * 7) for b, n, k in keys], FEED_LINES_SCHEMA)
    got = sorted(tuple(r) for r in changes.spelling_collisions(lines, table).collect())
    assert got == [(1, 2, "txn_1", ["TXN_1"]), (2, 2, " New", ["NEW", "new"])]
