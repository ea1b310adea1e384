"""Overlaying manual corrections and deriving each sale's total with its provenance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewledger.schema import KEY, MONEY, VALUE_COLUMNS

CORRECTED_TOTAL = "corrected_total"
ORIGINAL_TOTAL = "original_total"
FALLBACK_TOTAL = "fallback_calculated"

_FIX = "_fix_"


def attach_corrections(
    base: DataFrame, corrections: DataFrame, key: str = KEY, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """`base` left-joined to the correction values, prefixed `_fix_`; audit columns are dropped.

    Corrections for keys not in `base` add nothing.  The corrections side is a
    scanned table, so Spark's own size estimate decides between a broadcast and
    a shuffle join.
    """
    fixes = corrections.select(key, *[F.col(c).alias(_FIX + c) for c in columns])
    return base.join(fixes, key, "left")


def overlay_column(name: str) -> Column:
    """A non-NULL correction wins over the base value."""
    return F.coalesce(F.col(_FIX + name), F.col(name))


def derive_total(
    corrected: Column, original: Column, quantity: Column, price: Column
) -> Column:
    """Corrected total, else original total, else quantity x price held as money.

    A present total is never recomputed, even when it disagrees with the product.
    """
    return F.coalesce(corrected, original, (quantity * price).cast(MONEY))


def total_provenance(corrected: Column, original: Column) -> tuple[Column, Column]:
    """(is_total_reconciled, total_spent_source) for a sale's total."""
    reconciled = F.when(corrected.isNotNull() | original.isNotNull(), F.lit("Yes")).otherwise(
        F.lit("No")
    )
    source = (
        F.when(corrected.isNotNull(), F.lit(CORRECTED_TOTAL))
        .when(original.isNotNull(), F.lit(ORIGINAL_TOTAL))
        .otherwise(F.lit(FALLBACK_TOTAL))
    )
    return reconciled, source


def overlay(base: DataFrame, corrections: DataFrame, key: str = KEY) -> DataFrame:
    """Each value column takes the correction's non-NULL value, else the base value."""
    j = attach_corrections(base, corrections, key)
    return j.select(key, *[overlay_column(c).alias(c) for c in VALUE_COLUMNS])


def curate(clean: DataFrame, corrections: DataFrame, key: str = KEY) -> DataFrame:
    """The curated layer: overlay, derived total and total provenance, one row per clean row."""
    j = attach_corrections(clean, corrections, key)
    quantity = overlay_column("quantity")
    price = overlay_column("price_per_unit")
    corrected, original = F.col(_FIX + "total_spent"), F.col("total_spent")
    reconciled, source = total_provenance(corrected, original)
    return j.select(
        key,
        overlay_column("item").alias("item"),
        quantity.alias("quantity"),
        price.alias("price_per_unit"),
        derive_total(corrected, original, quantity, price).alias("total_spent"),
        reconciled.alias("is_total_reconciled"),
        source.alias("total_spent_source"),
        overlay_column("payment_method").alias("payment_method"),
        overlay_column("location").alias("location"),
        overlay_column("transaction_date").alias("transaction_date"),
    )
