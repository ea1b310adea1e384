"""What an ingest and manual corrections do to each other and to revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.functions.casts import as_text
from brewledger.functions.text import fold_label
from brewledger.operators.marts import REVENUE
from brewledger.schema import CLEAN_TYPES, KEY, VALUE_COLUMNS


def revenue_bridge(before: DataFrame, after: DataFrame) -> DataFrame:
    """How revenue per sales day moved between two curated layers: through new or through changed sales.

    A changed sale counts against its old day and towards its new one.  Undated
    sales are one row with a NULL sales_date; days without changes stay.
    """
    total = F.coalesce("total_spent", F.lit(0)).cast(REVENUE)
    old = before.select(KEY, F.col("transaction_date").alias("sales_date"), total.alias("_old"))
    new = after.select(KEY, F.col("transaction_date").alias("sales_date"), total.alias("_new"))
    known = before.select(KEY).distinct().withColumn("_known", F.lit(True))
    zero = F.lit(0).cast(REVENUE)
    added = new.join(known, KEY, "left").select(
        "sales_date",
        zero.alias("revenue_before"),
        F.when(F.col("_known").isNull(), F.col("_new")).otherwise(zero).alias("from_new_sales"),
        F.when(F.col("_known").isNull(), zero).otherwise(F.col("_new")).alias("from_changed_sales"),
        F.col("_new").alias("revenue_after"),
    )
    removed = old.select(
        "sales_date",
        F.col("_old").alias("revenue_before"),
        zero.alias("from_new_sales"),
        (-F.col("_old")).cast(REVENUE).alias("from_changed_sales"),
        zero.alias("revenue_after"),
    )
    parts = ("revenue_before", "from_new_sales", "from_changed_sales", "revenue_after")
    return removed.unionByName(added).groupBy("sales_date").agg(*[F.sum(c).cast(REVENUE).alias(c) for c in parts])


def proposed_corrections(curated: DataFrame) -> DataFrame:
    """Missing quantities and unit prices that a sale's other figures determine exactly.

    One row per sale where exactly one of the two is missing, the rest is
    positive, and the answer needs no rounding; the figure that is there stays NULL, which means 'keep'.
    """
    total, quantity, price = F.col("total_spent"), F.col("quantity"), F.col("price_per_unit")
    whole = F.floor(total / price)
    share = (total / quantity).cast(T.DecimalType(18, 4))
    fits = (whole * price == total) & (whole <= 2**31 - 1)
    found = curated.filter((total > 0) & (quantity.isNull() != price.isNull())).select(
        KEY,
        F.when(quantity.isNull() & (price > 0) & fits, whole.cast("int")).alias("quantity"),
        F.when(price.isNull() & (quantity > 0) & (share * quantity == total), share).alias("price_per_unit"),
    )
    return found.filter(F.col("quantity").isNotNull() | F.col("price_per_unit").isNotNull())


def overridden_news(corrections: DataFrame, newest: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Corrections that hide a different value which the tills sent after the correction was entered.

    `newest` holds the cleaned values of each sale's latest feed line, with its batch_id.
    """
    fixes = corrections.select(KEY, "corrected_at", *[F.col(c).alias("_fix_" + c) for c in VALUE_COLUMNS])
    received = feed_files.select("batch_id", "received_at")
    later = fixes.join(newest, KEY).join(received, "batch_id").filter(F.col("received_at") > F.col("corrected_at"))
    cells = F.array(
        *[
            F.when(
                F.col("_fix_" + c) != F.col(c),
                F.struct(
                    F.lit(c).alias("column_name"),
                    as_text(F.col("_fix_" + c), CLEAN_TYPES.get(c, T.StringType())).alias("corrected_value"),
                    as_text(F.col(c), CLEAN_TYPES.get(c, T.StringType())).alias("newer_value"),
                ),
            )
            for c in VALUE_COLUMNS
        ]
    )
    return later.select(
        KEY, F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("_c"), "corrected_at", "batch_id", "received_at"
    ).select(KEY, "_c.*", "corrected_at", "batch_id", "received_at")


def spelling_collisions(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Valid feed lines whose key is new to the landing table but equals stored keys apart from outer white space and case.

    Each file is compared with the table as it is before the file applies: the
    stored keys and those of earlier files.  Folded keys with one spelling are left out
    before any line is looked at.
    """
    stored = landed.select(KEY, F.lit(None).cast("long").alias("since"))
    spelled = (
        stored.union(lines.select(KEY, "batch_id"))
        .groupBy(fold_label(F.col(KEY)).alias("folded"), KEY)
        .agg(F.min(F.coalesce("since", F.lit(-(2**63)))).alias("since"))
    )
    several = (
        spelled.groupBy("folded")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(F.struct(KEY, "since"))).alias("spellings"))
        .filter("n > 1")
        .drop("n")
    )
    before = F.filter("spellings", lambda s: s["since"] < F.col("batch_id"))
    keys = F.transform(before, lambda s: s[KEY])
    return (
        lines.select("batch_id", "line_no", KEY, fold_label(F.col(KEY)).alias("folded"))
        .join(several, "folded")
        .select("batch_id", "line_no", KEY, keys.alias("landed_keys"))
        .filter((F.size("landed_keys") > 0) & ~F.array_contains("landed_keys", F.col(KEY)))
    )
