"""Small input tables built in the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from brewledger.schema import CORRECTIONS_SCHEMA, LANDED_SCHEMA

STAMP = dt.datetime(2024, 1, 2, 3, 4, 5)


def landed(spark, rows):
    """Landing rows: (transaction_id, item, quantity, price, total, payment, location, date) as text."""
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def corrections(spark, rows):
    """Correction rows: key, item, quantity, price, total, payment, location, date, author, time, reason."""
    return spark.createDataFrame(rows, CORRECTIONS_SCHEMA)


def fix(key, item=None, quantity=None, price=None, total=None, payment=None, location=None, date=None,
        author="ops", at=STAMP, reason=None):
    return (
        key,
        item,
        quantity,
        None if price is None else Decimal(price),
        None if total is None else Decimal(total),
        payment,
        location,
        date,
        author,
        at,
        reason,
    )


def no_corrections(spark):
    return corrections(spark, [])


# Six made-up sales with sentinels and blanks, and a fix for one of them.
SAMPLE_SALES = [
    ("S-01", "Chai", "3", "1.50", "4.50", "Cash", "Patio", "2024-03-04"),
    ("S-02", "Bagel", "1", "2.25", "ERROR", "Voucher", "Counter", "2024-03-05"),
    ("S-03", "UNKNOWN", "2", "4.00", "8.00", "ERROR", "Patio", "2024-03-06"),
    ("S-04", None, "4", "1.25", "5.00", None, "Counter", "2024-03-07"),
    ("S-05", "Ramen", "1", "9.75", "9.75", "Cash", "UNKNOWN", "2024-03-08"),
    ("S-06", "Chai", "2", "1.50", "3.00", "Voucher", None, "2024-03-09"),
]

SAMPLE_CORRECTIONS = [fix("S-04", item="Bagel", total="5.50", reason="rang up without a name")]
