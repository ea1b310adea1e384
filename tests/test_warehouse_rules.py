"""The warehouse's rules on small tables built here, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from brewledger.operators import quality
from brewledger.plans.warehouse import Warehouse
from tests.builders import SAMPLE_CORRECTIONS, SAMPLE_SALES, corrections, fix, landed, no_corrections


def build(spark, sales, fixes=None):
    return Warehouse(landed(spark, sales), corrections(spark, fixes) if fixes else no_corrections(spark))


def sale(key, item="Tea", quantity="2", price="3.00", total="6.00", payment="Cash", location="In-store", date="2024-01-05"):
    return (key, item, quantity, price, total, payment, location, date)


def test_sample_warehouse(spark):
    wh = build(spark, SAMPLE_SALES, SAMPLE_CORRECTIONS)
    assert {r.item_name: r.item_key for r in wh.dim_item.collect()} == {"Bagel": 1, "Chai": 2, "Ramen": 3, "Unknown Item": -1}
    pays = {r.payment_method_name: r.payment_method_key for r in wh.dim_payment_method.collect()}
    assert pays == {"Cash": 1, "Voucher": 2, "Unknown Payment Method": -1}
    locs = {r.location_name: r.location_key for r in wh.dim_location.collect()}
    assert locs == {"Counter": 1, "Patio": 2, "Unknown Location": -1}
    fact = {r.transaction_id: r for r in wh.fact_sales.collect()}
    assert len(fact) == 6
    assert (fact["S-02"].total_spent, fact["S-02"].is_total_reconciled, fact["S-02"].total_spent_source) == (
        Decimal("2.2500"), "No", "fallback_calculated")
    assert (fact["S-04"].item_key, fact["S-04"].payment_method_key, fact["S-04"].total_spent_source) == (1, -1, "corrected_total")
    assert (fact["S-03"].item_key, fact["S-03"].payment_method_key, fact["S-03"].location_key) == (-1, -1, 2)
    assert fact["S-01"].date_key == 20240304
    days = {r.date_key: r.day_name for r in wh.dim_date.collect()}
    assert days[20240304] == "Monday" and days[20240309] == "Saturday" and days[-1] == "Unknown"
    for mart in (wh.daily_sales, wh.daily_sales_by_item, wh.daily_sales_by_location, wh.daily_sales_by_payment):
        got = mart.collect()
        assert len(got) == 6
        assert sum(r.revenue for r in got) == Decimal("33")
        assert sum(r.transactions for r in got) == 6
        assert sum(r.units_sold for r in got) == 13
    report = quality.failure_counts(wh.relations(), quality.DECLARED_TESTS).collect()
    assert len(report) == 24 and all(r.status == "pass" for r in report)


def test_sentinels_are_exact_and_case_sensitive(spark):
    wh = build(spark, [sale("A", item="ERROR"), sale("B", item="error"), sale("C", item=" ERROR"),
                       sale("D", item="Unknown Item"), sale("UNKNOWN", item="Tea")])
    got = {r.transaction_id: r.item for r in wh.clean_sales.collect()}
    assert got == {"A": None, "B": "error", "C": " ERROR", "D": "Unknown Item", "UNKNOWN": "Tea"}


@pytest.mark.parametrize("column,value", [("quantity", "abc"), ("quantity", "2.0"), ("transaction_date", "2023-02-30"),
                                          ("price_per_unit", "NaN"), ("transaction_date", "2021")])
def test_uncastable_values_fail_when_materialised(spark, column, value):
    row = dict(zip(("transaction_id", "item", "quantity", "price_per_unit", "total_spent", "payment_method",
                    "location", "transaction_date"), sale("A")))
    row[column] = value
    wh = build(spark, [tuple(row.values())])
    with pytest.raises((PySparkException, Py4JJavaError)):
        wh.clean_sales.collect()


def test_padded_numbers_and_more_decimals(spark):
    wh = build(spark, [sale("A", quantity=" 3 ", price="1.23456", total="3.70")])
    r = wh.clean_sales.first()
    assert r.quantity == 3 and r.price_per_unit == Decimal("1.2346")


def test_corrections_keep_base_on_null_and_never_add_rows(spark):
    wh = build(spark, [sale("A"), sale("B")], [fix("A"), fix("Z", item="Cake"), fix("B", item="UNKNOWN", location=" Patio ")])
    got = {r.transaction_id: r for r in wh.curated_sales.collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].item == "Tea" and got["A"].total_spent_source == "original_total"
    assert got["B"].item == "UNKNOWN" and got["B"].location == " Patio "


def test_corrected_quantity_does_not_recompute_a_present_total(spark):
    wh = build(spark, [sale("A", quantity="2", price="3", total="6"), sale("B", quantity="2", price="3", total=None)],
               [fix("A", quantity=5), fix("B", quantity=5)])
    got = {r.transaction_id: r for r in wh.curated_sales.collect()}
    assert (got["A"].total_spent, got["A"].total_spent_source) == (Decimal("6"), "original_total")
    assert (got["B"].total_spent, got["B"].is_total_reconciled, got["B"].total_spent_source) == (
        Decimal("15"), "No", "fallback_calculated")


def test_provenance_never_compares_with_the_product(spark):
    wh = build(spark, [sale("A", total="99"), sale("B", price=None, total=None)])
    got = {r.transaction_id: r for r in wh.curated_sales.collect()}
    assert (got["A"].total_spent, got["A"].is_total_reconciled) == (Decimal("99"), "Yes")
    assert (got["B"].total_spent, got["B"].is_total_reconciled, got["B"].total_spent_source) == (
        None, "No", "fallback_calculated")


def test_padded_names_make_a_member_but_miss_it(spark):
    wh = build(spark, [sale("A", item=" Tea "), sale("B", item="Tea\t")])
    members = {r.item_name for r in wh.dim_item.collect()}
    assert members == {"Tea", "Tea\t", "Unknown Item"}
    keys = {r.transaction_id: r.item_key for r in wh.fact_sales.collect()}
    assert keys["A"] == -1 and keys["B"] != -1


def test_a_real_unknown_name_doubles_the_fact_row(spark):
    wh = build(spark, [sale("A", item="Unknown Item", total="5"), sale("B", item="Tea", total="1")])
    rows = wh.fact_sales.filter("transaction_id = 'A'").collect()
    assert sorted(r.item_key for r in rows) == [-1, 2]
    dup = quality.unique(wh.fact_sales, "transaction_id").collect()
    assert [(r.value, r.occurrences) for r in dup] == [("A", 2)]
    assert wh.daily_sales.first().revenue == Decimal("11")
    assert wh.daily_sales.first().transactions == 2


def test_keys_are_name_ranks_and_shift(spark):
    before = {r.item_name: r.item_key for r in build(spark, [sale("1", item="B"), sale("2", item="C")]).dim_item.collect()}
    after = {r.item_name: r.item_key for r in build(spark, [sale("1", item="B"), sale("2", item="C"), sale("3", item="A")]).dim_item.collect()}
    assert before["B"] == 1 and after["B"] == 2 and after["A"] == 1


def test_names_rank_by_code_point_with_case_kept(spark):
    names = ["cash", "Cash", "Éclair", "Zebra", "apple", "Apple"]
    wh = build(spark, [sale(str(i), item=n) for i, n in enumerate(names)])
    ranked = [r.item_name for r in wh.dim_item.filter("item_key > 0").orderBy("item_key").collect()]
    assert ranked == sorted(names)


def test_empty_input_keeps_unknown_members(spark):
    wh = build(spark, [])
    assert [r.date_key for r in wh.dim_date.collect()] == [-1]
    assert [r.item_key for r in wh.dim_item.collect()] == [-1]
    assert wh.fact_sales.count() == 0 and wh.daily_sales.count() == 0


def test_ratios_of_sums_and_null_measures(spark):
    wh = build(spark, [sale("A", quantity="2", total="10"), sale("B", quantity="3", price=None, total=None),
                       sale("C", quantity=None, price=None, total=None, date="2024-01-06")])
    got = {r.sales_date: r for r in wh.daily_sales.collect()}
    d1 = got[dt.date(2024, 1, 5)]
    assert (d1.revenue, d1.transactions, d1.units_sold, d1.avg_ticket, d1.avg_selling_price) == (
        Decimal("10"), 2, 5, 5.0, 2.0)
    d2 = got[dt.date(2024, 1, 6)]
    assert (d2.revenue, d2.avg_ticket, d2.avg_selling_price) == (Decimal("0"), 0.0, None)
    share = wh.daily_sales_by_item.filter("sales_date = date'2024-01-06'").first().item_revenue_share_pct
    assert share is None


def test_undated_sales_form_their_own_share_group_sorted_last(spark):
    wh = build(spark, [sale("A", item="Tea", total="1", date=None), sale("B", item="Cake", total="3", date="UNKNOWN"),
                       sale("C", item="Tea", total="5")])
    rows = wh.daily_sales_by_item.collect()
    assert rows[-1].sales_date is None and rows[-1].is_unknown_date == "Yes"
    undated = {r.item_name: r.item_revenue_share_pct for r in rows if r.sales_date is None}
    assert undated == {"Tea": 0.25, "Cake": 0.75}
    assert [r.sales_date for r in wh.daily_sales.collect()][-1] is None


def test_unique_and_relationship_checks_find_planted_faults(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "v string")
    assert [(r.value, r.occurrences) for r in quality.unique(df, "v").collect()] == [("a", 3)]
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert quality.relationships(child, "k", parent, "k").count() == 2


def test_correction_checks(spark):
    df = corrections(spark, [fix("A"), fix("A"), fix(None), fix("B", author=None), fix("C", author="")])
    got = sorted((r.transaction_id or "", r.violation) for r in quality.check_corrections(df).collect())
    assert got == [("", "null_key"), ("A", "duplicate_key"), ("B", "null_author")]
