"""Reports and profiles on a small warehouse, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from brewledger.operators import profiles, reports
from brewledger.operators.clean import scrub_sentinels
from brewledger.plans.warehouse import Warehouse
from tests.builders import STAMP, corrections, fix, landed

JAN5, JAN8, FEB1 = dt.date(2024, 1, 5), dt.date(2024, 1, 8), dt.date(2024, 2, 1)

SALES = [
    ("A", "Tea", "2", "3.00", "6.00", "Cash", "Patio", "2024-01-05"),
    ("B", " Tea ", "1", "3.00", "3.00", "Cash", "Patio", "2024-01-05"),
    ("C", "Cake", "1", "4.00", "5.00", "Card", "Counter", "2024-01-08"),
    ("D", None, "3", "2.00", None, None, None, "ERROR"),
    ("E", "Tea", None, None, "UNKNOWN", "Card", "Counter", "2024-02-01"),
]
FIXES = [fix("A", total="7.00", author="kim"), fix("C", item="Cake", quantity=2), fix("Z", item="Pie", reason="no such sale")]


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(landed(spark, SALES), corrections(spark, FIXES))


def found(df):
    plain = lambda v: float(v) if isinstance(v, Decimal) else v
    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=str)


def same(df, *rows):
    assert found(df) == sorted(rows, key=str)


def test_sentinels_become_null(wh):
    dates = {r.transaction_id: (r.total_spent, r.transaction_date) for r in scrub_sentinels(wh.landed).collect()}
    assert dates["D"] == (None, None) and dates["E"] == (None, "2024-02-01") and dates["A"] == ("6.00", "2024-01-05")


def test_monthly_and_weekday_sales(wh):
    same(reports.monthly_sales(wh.fact_sales, wh.dim_date), (2024, 1, 15.0, 3, 5), (2024, 2, 0.0, 1, 0), (None, None, 6.0, 1, 3))
    same(
        reports.weekday_sales(wh.fact_sales, wh.dim_date),
        ("Friday", 10.0, 2, 3, 1), ("Monday", 5.0, 1, 2, 1), ("Thursday", 0.0, 1, 0, 1), ("Unknown", 6.0, 1, 3, 0),
    )


def test_location_payment_matrix(wh):
    same(
        reports.location_payment_matrix(wh.fact_sales, wh.dim_location, wh.dim_payment_method),
        (2, "Patio", 2, "Cash", 10.0, 2), (1, "Counter", 1, "Card", 5.0, 2),
        (-1, "Unknown Location", -1, "Unknown Payment Method", 6.0, 1),
    )


def test_top_items_per_month(wh):
    same(
        reports.top_items_per_month(wh.fact_sales, wh.dim_date, wh.dim_item, k=2),
        (2024, 1, 1, 2, "Tea", 7.0), (2024, 1, 2, 1, "Cake", 5.0), (2024, 2, 1, 2, "Tea", 0.0),
    )


def test_totals_that_disagree_and_their_sources(wh):
    same(
        reports.total_mismatches(wh.curated_sales),
        ("A", 2, 3.0, 7.0, 6.0, 1.0, "corrected_total"), ("C", 2, 4.0, 5.0, 8.0, -3.0, "original_total"),
    )
    same(
        reports.revenue_by_total_source(wh.curated_sales),
        ("corrected_total", 1, 7.0, 0), ("original_total", 2, 8.0, 0), ("fallback_calculated", 2, 6.0, 1),
    )


def test_missing_days_and_price_history(wh):
    missing = [r.missing_date for r in reports.missing_days(wh.dim_date).collect()]
    assert missing == [JAN5 + dt.timedelta(days=n) for n in range(1, 27) if n != 3]
    same(reports.item_price_history(wh.curated_sales), ("Tea", 3.0, 2, JAN5, JAN5), ("Cake", 4.0, 1, JAN8, JAN8))


def test_corrections_are_audited(wh):
    same(
        reports.correction_audit(wh.clean_sales, wh.corrections),
        ("A", "total_spent", "6.0000", "7.0000", "kim", STAMP), ("C", "quantity", "1", "2", "ops", STAMP),
    )
    same(reports.orphan_corrections(wh.corrections, wh.landed), ("Z", "ops", STAMP, "no such sale"))
    same(reports.corrections_by_author(wh.corrections, wh.landed), ("kim", 1, 1, STAMP, STAMP), ("ops", 2, 1, STAMP, STAMP))


def test_members_missed_for_their_padding(wh, spark):
    dims = lambda w: {"item": w.dim_item, "payment_method": w.dim_payment_method, "location": w.dim_location}
    same(reports.untrimmed_key_misses(wh.curated_sales, dims(wh)), ("B", "item", " Tea ", 2))
    # A real item that is called like the unknown member gets both keys.
    other = Warehouse(landed(spark, [("F", "Unknown Item", "1", "1", "1", "Cash", "Patio ", "2024-01-05")]), corrections(spark, []))
    same(
        reports.untrimmed_key_misses(other.curated_sales, dims(other)),
        ("F", "item", "Unknown Item", 1), ("F", "location", "Patio ", 1),
    )
    same(reports.duplicate_fact_rows(other.fact_sales), ("F", 2))


def test_unknown_member_revenue(wh):
    same(
        reports.unknown_member_revenue(wh.fact_sales),
        ("date", 1, 6.0, 6 / 21), ("item", 2, 9.0, 9 / 21), ("payment_method", 1, 6.0, 6 / 21), ("location", 1, 6.0, 6 / 21),
    )


def test_spellings_and_sentinels_are_profiled(wh):
    same(profiles.label_spellings(wh.curated_sales, ["item", "location"]), ("item", "tea", [" Tea ", "Tea"], 3))
    rows = {r.column_name: tuple(r)[1:] for r in profiles.sentinel_profile(wh.landed).collect()}
    assert rows["transaction_date"] == (0, 1, 0, 0, 5) and rows["total_spent"] == (1, 0, 1, 0, 5)


def test_clean_columns_are_profiled(wh):
    rows = {r.column_name: tuple(r)[1:] for r in profiles.column_profile(wh.clean_sales).collect()}
    assert rows["quantity"] == (4, 3, "1", "3") and rows["transaction_date"] == (4, 3, "2024-01-05", "2024-02-01")
    assert rows["total_spent"] == (3, 3, "3.0000", "6.0000")


def test_profiling_exchanges_no_copies_of_whole_rows(wh):
    plan = profiles.column_profile(wh.clean_sales)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_wide_rows_carry_member_names(wh):
    wide = reports.sales_wide(wh.fact_sales, wh.dim_date, wh.dim_item, wh.dim_payment_method, wh.dim_location)
    rows = {r.transaction_id: (r.full_date, r.day_name, r.item_name, r.location_name) for r in wide.collect()}
    assert rows["C"] == (JAN8, "Monday", "Cake", "Counter")
    assert rows["D"] == (None, "Unknown", "Unknown Item", "Unknown Location")
