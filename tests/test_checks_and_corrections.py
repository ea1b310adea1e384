"""The correction jobs on a folder of tables, and each kind of data test with a planted fault."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brewledger.operators import quality
from brewledger.plans import jobs
from brewledger.plans.warehouse import Warehouse
from tests.builders import SAMPLE_CORRECTIONS, SAMPLE_SALES, corrections, fix, landed

SALES = [
    ("A", "Tea", "2", "3.00", "6.00", "Cash", "Bar", "2024-01-05"),
    ("B", "Tea", "2", "3.00", "ERROR", "Cash", "Bar", "2024-01-05"),
    ("C", "Tea", "UNKNOWN", "3.00", None, "Cash", "Bar", None),
    ("D", "Tea", "2", "3.00", "7.00", "Cash", "Bar", "2024-01-05"),
]
FIXES = [
    fix("A", quantity=5, item="UNKNOWN"),  # the total that is there stays
    fix("B", quantity=4, date=dt.date(2024, 2, 1)),
    fix("D", total="1.25", location=" Patio"),
    fix("Z", total="9.00"),  # a sale that does not exist
]


@pytest.fixture
def folder(spark, scratch):
    landed(spark, SALES).write.parquet(scratch + "/landed_sales.parquet")
    corrections(spark, FIXES).write.parquet(scratch + "/sales_corrections.parquet")
    return scratch


def by_key(df):
    return {r.transaction_id: tuple(r)[1:] for r in df.collect()}


def test_corrections_and_totals(spark, folder):
    day = dt.date(2024, 1, 5)
    assert by_key(jobs.correction_overlay(spark, folder)) == {
        "A": ("UNKNOWN", 5, Decimal("3.0000"), Decimal("6.0000"), "Cash", "Bar", day),
        "B": ("Tea", 4, Decimal("3.0000"), None, "Cash", "Bar", dt.date(2024, 2, 1)),
        "C": ("Tea", None, Decimal("3.0000"), None, "Cash", "Bar", None),
        "D": ("Tea", 2, Decimal("3.0000"), Decimal("1.2500"), "Cash", " Patio", day),
    }
    assert by_key(jobs.total_fallback(spark, folder)) == {"A": (6,), "B": (12,), "C": (None,), "D": (Decimal("1.25"),)}
    assert by_key(jobs.total_provenance(spark, folder)) == {
        "A": ("Yes", "original_total"),
        "B": ("No", "fallback_calculated"),
        "C": ("No", "fallback_calculated"),
        "D": ("Yes", "corrected_total"),
    }


def test_declared_checks_pass_on_a_sound_warehouse(spark, folder):
    assert {r.violations for r in jobs.check_not_null(spark, folder).collect()} == {0}
    assert jobs.check_unique(spark, folder).collect() == []
    assert jobs.check_relationships(spark, folder).collect() == []


def test_declared_checks_find_planted_faults(spark):
    wh = Warehouse(landed(spark, SAMPLE_SALES), corrections(spark, SAMPLE_CORRECTIONS))
    wh.fact_sales = wh.fact_sales.replace({"S-05": "S-06"}, subset=["transaction_id"]).replace({20240305: 19990101}, subset=["date_key"]).checkpoint()
    relations = dict(wh.relations())
    relations["dim_item"] = wh.dim_item.where("item_key <> 2").checkpoint()  # Chai, sold twice
    relations["clean_sales"] = wh.clean_sales.withColumn("transaction_id", F.expr("nullif(transaction_id, 'S-01')"))
    nulls = quality.null_counts(relations, quality.DECLARED_TESTS).where("violations > 0").collect()
    assert list(map(tuple, nulls)) == [("clean_sales", "transaction_id", 1)]
    orphans = sorted(map(tuple, quality.orphan_keys(relations, quality.DECLARED_TESTS).collect()))
    assert orphans == [("S-01", "item_key", 2), ("S-02", "date_key", 19990101), ("S-06", "item_key", 2)]
    repeated = quality.repeated_values(relations, quality.DECLARED_TESTS).collect()
    assert list(map(tuple, repeated)) == [("fact_sales", "transaction_id", "S-06", 2)]
