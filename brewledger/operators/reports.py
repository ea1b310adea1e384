"""Reports over the curated layer and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.functions.casts import as_text
from brewledger.functions.joins import lookup_side
from brewledger.functions.ranks import min_of_later
from brewledger.functions.ratios import safe_ratio
from brewledger.functions.text import trim_blanks
from brewledger.operators.marts import REVENUE
from brewledger.schema import CLEAN_TYPES, KEY, LABEL_DIMENSIONS, MONEY, UNKNOWN_KEY, VALUE_COLUMNS


def _revenue():
    return F.sum(F.coalesce("total_spent", F.lit(0))).cast(REVENUE).alias("revenue")


def _transactions():
    return F.count_distinct(KEY).cast(T.LongType()).alias("transactions")


def _units():
    return F.sum(F.coalesce("quantity", F.lit(0))).cast(T.LongType()).alias("units_sold")


def monthly_sales(fact: DataFrame, dim_date: DataFrame, proven_small: bool = False) -> DataFrame:
    """Revenue, transactions and units per calendar month; undated sales form one group."""
    dates = dim_date.select("date_key", "year_number", "month_number")
    return (
        fact.join(lookup_side(dates, proven_small), "date_key")
        .groupBy("year_number", "month_number")
        .agg(_revenue(), _transactions(), _units())
        .orderBy(F.col("year_number").asc_nulls_last(), F.col("month_number").asc_nulls_last())
    )


def weekday_sales(fact: DataFrame, dim_date: DataFrame, proven_small: bool = False) -> DataFrame:
    """Sales per weekday name, 'Unknown' for undated sales, with the count of dated days."""
    dates = dim_date.select("date_key", "day_name", "full_date")
    return (
        fact.join(lookup_side(dates, proven_small), "date_key")
        .groupBy("day_name")
        .agg(
            _revenue(),
            _transactions(),
            _units(),
            F.count_distinct("full_date").cast(T.LongType()).alias("days"),
        )
    )


def location_payment_matrix(
    fact: DataFrame, dim_location: DataFrame, dim_payment_method: DataFrame, proven_small: bool = False
) -> DataFrame:
    """Revenue and transactions per (location member, payment member) pair with sales."""
    loc = dim_location.select("location_key", "location_name")
    pay = dim_payment_method.select("payment_method_key", "payment_method_name")
    return (
        fact.join(lookup_side(loc, proven_small), "location_key")
        .join(lookup_side(pay, proven_small), "payment_method_key")
        .groupBy("location_key", "location_name", "payment_method_key", "payment_method_name")
        .agg(_revenue(), _transactions())
    )


def top_items_per_month(
    fact: DataFrame, dim_date: DataFrame, dim_item: DataFrame, k: int = 5, proven_small: bool = False
) -> DataFrame:
    """The `k` item members with the highest revenue in each dated month.

    Revenue is aggregated per month and member first, so the ranking window
    only sees one small row per pair.
    """
    dates = dim_date.filter(F.col("is_unknown") == "No").select("date_key", "year_number", "month_number")
    items = dim_item.select("item_key", "item_name")
    per_member = (
        fact.join(lookup_side(dates, proven_small), "date_key")
        .join(lookup_side(items, proven_small), "item_key")
        .groupBy("year_number", "month_number", "item_key", "item_name")
        .agg(_revenue())
    )
    order = Window.partitionBy("year_number", "month_number").orderBy(
        F.col("revenue").desc(), F.col("item_name").asc(), F.col("item_key").asc()
    )
    return (
        per_member.withColumn("rank", F.row_number().over(order).cast(T.IntegerType()))
        .filter(F.col("rank") <= k)
        .select("year_number", "month_number", "rank", "item_key", "item_name", "revenue")
    )


def total_mismatches(curated: DataFrame) -> DataFrame:
    """Sales whose total differs from quantity x unit price, with the exact difference."""
    product = (F.col("quantity") * F.col("price_per_unit"))
    present = F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull() & F.col("total_spent").isNotNull()
    return curated.filter(present & (F.col("total_spent") != product)).select(
        KEY,
        "quantity",
        "price_per_unit",
        "total_spent",
        product.cast(MONEY).alias("expected_total"),
        (F.col("total_spent") - product).cast(MONEY).alias("difference"),
        "total_spent_source",
    )


def revenue_by_total_source(curated: DataFrame) -> DataFrame:
    """Rows, revenue and NULL totals per total_spent_source."""
    return curated.groupBy("total_spent_source").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("sales"),
        _revenue(),
        F.count_if(F.col("total_spent").isNull()).cast(T.LongType()).alias("null_totals"),
    )


def missing_days(dim_date: DataFrame) -> DataFrame:
    """Calendar days strictly between the first and last known date that have no date member.

    The calendar is generated from the two bounds with `sequence`, so its size
    is the span in days, not the size of the data.
    """
    known = dim_date.filter(F.col("is_unknown") == "No").select("full_date")
    bounds = known.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    calendar = bounds.filter(F.datediff("hi", "lo") >= 2).select(
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("missing_date")
    )
    return calendar.join(
        known.withColumnRenamed("full_date", "missing_date"), "missing_date", "left_anti"
    ).orderBy("missing_date")


def item_price_history(curated: DataFrame) -> DataFrame:
    """Per space-trimmed item and unit price: sales and the first and last sale date."""
    name = trim_blanks(F.col("item"))
    return (
        curated.filter(F.col("price_per_unit").isNotNull() & F.col("item").isNotNull() & (name != ""))
        .groupBy(name.alias("item_name"), "price_per_unit")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("sales"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def sales_wide(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_item: DataFrame,
    dim_payment_method: DataFrame,
    dim_location: DataFrame,
    proven_small: bool = False,
) -> DataFrame:
    """Each fact row with its date, weekday and member names."""
    return (
        fact.join(lookup_side(dim_date.select("date_key", "full_date", "day_name"), proven_small), "date_key")
        .join(lookup_side(dim_item.select("item_key", "item_name"), proven_small), "item_key")
        .join(lookup_side(dim_payment_method.select("payment_method_key", "payment_method_name"), proven_small), "payment_method_key")
        .join(lookup_side(dim_location.select("location_key", "location_name"), proven_small), "location_key")
        .select(
            KEY,
            "full_date",
            "day_name",
            "item_key",
            "item_name",
            "payment_method_key",
            "payment_method_name",
            "location_key",
            "location_name",
            "quantity",
            "price_per_unit",
            "total_spent",
            "total_spent_source",
        )
    )


def correction_audit(clean: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every field a correction really changed: old and new value as text, author and time."""
    j = corrections.select(
        KEY, "corrected_by", "corrected_at", *[F.col(c).alias("_new_" + c) for c in VALUE_COLUMNS]
    ).join(clean, KEY)
    types = dict(clean.dtypes)
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                as_text(F.col(c), CLEAN_TYPES.get(c, T.StringType())).alias("old_value"),
                as_text(F.col("_new_" + c), CLEAN_TYPES.get(c, T.StringType())).alias("new_value"),
                (F.col("_new_" + c).isNotNull() & ~F.col("_new_" + c).eqNullSafe(F.col(c))).alias("_changed"),
            )
            for c in VALUE_COLUMNS
            if c in types
        ]
    )
    return (
        j.select(KEY, "corrected_by", "corrected_at", F.explode(changes).alias("_c"))
        .filter(F.col("_c._changed"))
        .select(KEY, "_c.column_name", "_c.old_value", "_c.new_value", "corrected_by", "corrected_at")
    )


def duplicate_fact_rows(fact: DataFrame) -> DataFrame:
    """Sales with more than one fact row, and how many."""
    return (
        fact.groupBy(KEY)
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("fact_rows"))
        .filter(F.col("fact_rows") > 1)
    )


def untrimmed_key_misses(curated: DataFrame, dims: dict[str, DataFrame], proven_small: bool = False) -> DataFrame:
    """Curated values given -1 in the fact although their space-trimmed form is a real member.

    The fact looks names up as stored, so these are the padded names, and those
    that equal the unknown member's own name.  One pass over the curated rows
    finds them, and one lookup resolves all attributes.
    """
    members = None
    for column, dim in dims.items():
        key, name, _ = LABEL_DIMENSIONS[column]
        some = dim.filter(F.col("is_unknown") == "No").select(
            F.lit(column).alias("attribute"), F.col(name).alias("_member"), F.col(key).alias("member_key")
        )
        members = some if members is None else members.unionByName(some)

    def missed(column: str):
        value = F.col(column)
        return (value != trim_blanks(value)) | (value == LABEL_DIMENSIONS[column][2])

    cells = [
        F.when(missed(c), F.struct(F.lit(c).alias("attribute"), F.col(c).alias("raw_value"))) for c in dims
    ]
    rows = curated.select(KEY, F.explode(F.filter(F.array(*cells), lambda c: c.isNotNull())).alias("_c")).select(
        KEY, "_c.*", trim_blanks(F.col("_c.raw_value")).alias("_member")
    )
    return rows.join(lookup_side(members, proven_small), ["attribute", "_member"]).select(
        KEY, "attribute", "raw_value", "member_key"
    )


def unknown_member_revenue(fact: DataFrame) -> DataFrame:
    """Fact rows and revenue on each dimension's unknown member, and their revenue share."""
    total = F.coalesce("total_spent", F.lit(0))
    keys = {"date": "date_key", "item": "item_key", "payment_method": "payment_method_key", "location": "location_key"}
    aggs = [F.sum(total).cast(REVENUE).alias("_total")]
    for attr, key in keys.items():
        unknown = F.col(key) == UNKNOWN_KEY
        aggs += [
            F.count_if(unknown).cast(T.LongType()).alias(f"{attr}__rows"),
            F.sum(F.when(unknown, total).otherwise(F.lit(0))).cast(REVENUE).alias(f"{attr}__rev"),
        ]
    wide = fact.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(attr).alias("attribute"),
                F.col(f"{attr}__rows").alias("unknown_rows"),
                F.coalesce(F.col(f"{attr}__rev"), F.lit(0).cast(REVENUE)).alias("unknown_revenue"),
                safe_ratio(F.coalesce(F.col(f"{attr}__rev"), F.lit(0)), F.col("_total")).alias("revenue_share"),
            )
            for attr in keys
        ]
    )
    return wide.select(F.explode(rows).alias("_r")).select("_r.*")


def mart_consistency(daily: DataFrame, by_item: DataFrame, by_location: DataFrame, by_payment: DataFrame) -> DataFrame:
    """Per day of the daily mart: each mart's revenue and each breakdown's share sum."""
    day = ["sales_date", "is_unknown_date"]

    def summed(mart: DataFrame, prefix: str, share: str) -> DataFrame:
        return mart.groupBy(*day).agg(
            F.sum("revenue").cast(REVENUE).alias(f"{prefix}_revenue"),
            F.sum(share).cast(T.DoubleType()).alias(f"{prefix}_share_sum"),
        )

    out = daily.select(*day, F.col("revenue").alias("daily_revenue"))
    for mart, prefix, share in (
        (by_item, "item", "item_revenue_share_pct"),
        (by_location, "location", "location_revenue_share_pct"),
        (by_payment, "payment", "payment_revenue_share_pct"),
    ):
        out = _join_day(out, summed(mart, prefix, share))
    return out.select(
        *day,
        "daily_revenue",
        "item_revenue",
        "location_revenue",
        "payment_revenue",
        "item_share_sum",
        "location_share_sum",
        "payment_share_sum",
    )


def _join_day(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on (sales_date, is_unknown_date), matching the NULL date of the undated row."""
    r = right.withColumnRenamed("sales_date", "_rd").withColumnRenamed("is_unknown_date", "_ru")
    cond = F.col("sales_date").eqNullSafe(F.col("_rd")) & (F.col("is_unknown_date") == F.col("_ru"))
    return left.join(r, cond, "left").drop("_rd", "_ru")


def orphan_corrections(corrections: DataFrame, landed: DataFrame) -> DataFrame:
    """Corrections naming a sale absent from the landing table."""
    return corrections.join(landed.select(KEY), KEY, "left_anti").select(
        KEY, "corrected_by", "corrected_at", "reason"
    )


def corrections_by_author(corrections: DataFrame, landed: DataFrame) -> DataFrame:
    """Per author as stored: corrections, how many took effect, first and last entry time."""
    fixes_something = F.greatest(*[F.col(c).isNotNull() for c in VALUE_COLUMNS])
    found = corrections.join(
        landed.select(KEY).withColumn("_found", F.lit(True)), KEY, "left"
    )
    return found.groupBy("corrected_by").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("corrections"),
        F.count_if(F.col("_found").isNotNull() & fixes_something).cast(T.LongType()).alias("applied"),
        F.min("corrected_at").alias("first_at"),
        F.max("corrected_at").alias("last_at"),
    )


def key_changes(before: DataFrame, after: DataFrame, key: str, name: str) -> DataFrame:
    """Member names whose key differs between two builds of a dimension (NULL where absent)."""
    b = before.filter(F.col("is_unknown") == "No").select(name, F.col(key).alias("key_before"))
    a = after.filter(F.col("is_unknown") == "No").select(name, F.col(key).alias("key_after"))
    return (
        b.join(a, name, "full")
        .filter(~F.col("key_before").eqNullSafe(F.col("key_after")))
        .select(name, "key_before", "key_after")
    )


def out_of_order_files(feed_files: DataFrame) -> DataFrame:
    """Files received after a file with a higher batch_id, and by how much.

    Such a file is applied before the later-numbered file it arrived after, so
    its lines lose to that file's lines for shared keys.  Columns: batch_id,
    file_name, received_at, overtaken_at (the earliest arrival of any
    higher-numbered file) and hours_late.
    """
    files = feed_files.select("batch_id", "file_name", "received_at")
    with_later = min_of_later(files, "batch_id", "received_at", "overtaken_at")
    late = with_later.filter(F.col("received_at") > F.col("overtaken_at"))
    return late.select(
        "batch_id",
        "file_name",
        "received_at",
        "overtaken_at",
        (
            (F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(F.col("overtaken_at").cast("timestamp")))
            / F.lit(3_600_000_000.0)
        ).alias("hours_late"),
    )


def compare_daily(without: DataFrame, with_: DataFrame) -> DataFrame:
    """Two daily marts side by side per (sales_date, is_unknown_date), with the revenue change.

    Days missing from one side count as 0 revenue and 0 transactions there.
    """
    w = without.select(
        F.col("sales_date").alias("_d"),
        F.col("is_unknown_date").alias("_u"),
        F.col("revenue").alias("revenue_without"),
        F.col("transactions").alias("transactions_without"),
    )
    a = with_.select("sales_date", "is_unknown_date", F.col("revenue").alias("revenue_with"),
                     F.col("transactions").alias("transactions_with"))
    cond = F.col("sales_date").eqNullSafe(F.col("_d")) & (F.col("is_unknown_date") == F.col("_u"))
    j = a.join(w, cond, "full")
    zero = F.lit(0).cast(REVENUE)
    return j.select(
        F.when(F.col("is_unknown_date").isNotNull(), F.col("sales_date")).otherwise(F.col("_d")).alias("sales_date"),
        F.coalesce("is_unknown_date", "_u").alias("is_unknown_date"),
        F.coalesce("revenue_without", zero).alias("revenue_without"),
        F.coalesce("revenue_with", zero).alias("revenue_with"),
        (F.coalesce("revenue_with", zero) - F.coalesce("revenue_without", zero)).cast(REVENUE).alias("revenue_change"),
        F.coalesce("transactions_without", F.lit(0)).cast(T.LongType()).alias("transactions_without"),
        F.coalesce("transactions_with", F.lit(0)).cast(T.LongType()).alias("transactions_with"),
    ).orderBy(F.col("sales_date").asc_nulls_last())
