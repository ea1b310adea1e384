"""Dimensions with an unknown member, and the fact that looks their keys up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.functions.joins import lookup_side
from brewledger.functions.ranks import rank_distinct
from brewledger.functions.text import trim_blanks
from brewledger.schema import KEY, LABEL_DIMENSIONS, UNKNOWN_KEY

DATE_DIM_COLUMNS = (
    "date_key",
    "full_date",
    "day_of_month",
    "month_number",
    "month_name_short",
    "quarter_number",
    "year_number",
    "day_name",
    "is_unknown",
)


LABEL_COLUMNS = ("item", "location", "payment_method")


def dimension_members(curated: DataFrame) -> DataFrame:
    """Distinct members of all four dimensions in one pass over the curated layer.

    Columns: attribute ('item', 'location', 'payment_method' or 'date'), name
    (the space-trimmed, non-empty label) and full_date (the non-NULL date).
    The partial aggregation before the shuffle leaves one row per member and
    task, so the result is as small as the dimensions.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("attribute"),
                trim_blanks(F.col(c)).alias("name"),
                F.lit(None).cast(T.DateType()).alias("full_date"),
            )
            for c in LABEL_COLUMNS
        ],
        F.struct(
            F.lit("date").alias("attribute"),
            F.lit(None).cast(T.StringType()).alias("name"),
            F.col("transaction_date").alias("full_date"),
        ),
    )
    members = curated.select(F.explode(cells).alias("_m")).select("_m.*")
    keep = (F.col("name").isNotNull() & (F.col("name") != "")) | F.col("full_date").isNotNull()
    return members.filter(keep).distinct()


def dates_to_dimension(dates: DataFrame) -> DataFrame:
    """The date dimension from distinct non-NULL dates in `full_date`, plus the unknown row (-1)."""
    spark = dates.sparkSession
    d = F.col("full_date")
    known = dates.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType()).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.quarter(d).alias("quarter_number"),
        F.year(d).alias("year_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.lit("No").alias("is_unknown"),
    )
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast(T.IntegerType()).alias("date_key"),
        F.lit(None).cast(T.DateType()).alias("full_date"),
        F.lit(None).cast(T.IntegerType()).alias("day_of_month"),
        F.lit(None).cast(T.IntegerType()).alias("month_number"),
        F.lit("Unknown").alias("month_name_short"),
        F.lit(None).cast(T.IntegerType()).alias("quarter_number"),
        F.lit(None).cast(T.IntegerType()).alias("year_number"),
        F.lit("Unknown").alias("day_name"),
        F.lit("Yes").alias("is_unknown"),
    )
    return known.unionByName(unknown)


def names_to_dimension(names: DataFrame, column: str, rows: int | None = None) -> DataFrame:
    """A label dimension from distinct non-empty names in `name`, plus the unknown member.

    Keys are 1-based ranks in code point order; case is kept, so 'Cash' and
    'cash' are two members, and a real name equal to the unknown member's name
    gets its own numbered row too.  Keys change when a new name sorts before
    existing ones.
    """
    key, name, unknown_name = LABEL_DIMENSIONS[column]
    spark = names.sparkSession
    known = rank_distinct(names.select(F.col("name").alias(name)), name, key, rows=rows).select(
        key, name, F.lit("No").alias("is_unknown")
    )
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast(T.LongType()).alias(key),
        F.lit(unknown_name).alias(name),
        F.lit("Yes").alias("is_unknown"),
    )
    return known.unionByName(unknown)


def label_dimension(df: DataFrame, column: str) -> DataFrame:
    """Distinct space-trimmed names of `column` numbered from 1 in code point order, plus the unknown member.

    The distinct names are checkpointed once, then numbered.
    """
    names = (
        df.select(trim_blanks(F.col(column)).alias("name"))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
        .checkpoint()
    )
    return names_to_dimension(names, column)


def member_counts(members: DataFrame) -> dict[str, int]:
    """Members per attribute of `dimension_members` output: four small rows reach the driver."""
    counts = {r.attribute: int(r.n) for r in members.groupBy("attribute").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {a: counts.get(a, 0) for a in ("date", *LABEL_COLUMNS)}


def dimensions_from_members(members: DataFrame, counts: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """The four dimensions from `dimension_members` output, keyed by table name."""
    counts = counts if counts is not None else member_counts(members)
    dims = {"dim_date": dates_to_dimension(members.filter(F.col("attribute") == "date").select("full_date"))}
    for column in LABEL_COLUMNS:
        names = members.filter(F.col("attribute") == column).select("name")
        dims["dim_" + column] = names_to_dimension(names, column, rows=counts[column])
    return dims


def build_fact(
    curated: DataFrame,
    dim_date: DataFrame,
    dim_item: DataFrame,
    dim_payment_method: DataFrame,
    dim_location: DataFrame,
    proven_small: bool = False,
) -> DataFrame:
    """One row per curated sale and matching member set, with surrogate keys (-1 when unmatched).

    Label lookups compare the untrimmed curated value with the member name, and
    the unknown member takes part, so a padded name gets -1 and a name equal to
    the unknown member's matches two rows.  Each dimension is broadcast when
    its size is proven small, so the fact side is never shuffled for them;
    `proven_small` says the caller has already proven it.
    """
    fact = curated.join(
        lookup_side(dim_date.select(F.col("full_date").alias("_d"), "date_key"), proven_small),
        F.col("transaction_date") == F.col("_d"),
        "left",
    ).drop("_d")
    for column, dim in (("item", dim_item), ("payment_method", dim_payment_method), ("location", dim_location)):
        key, name, _ = LABEL_DIMENSIONS[column]
        lookup = lookup_side(dim.select(F.col(name).alias("_n"), key), proven_small)
        fact = fact.join(lookup, F.col(column) == F.col("_n"), "left").drop("_n")
    return fact.select(
        KEY,
        F.coalesce("date_key", F.lit(UNKNOWN_KEY)).cast(T.IntegerType()).alias("date_key"),
        F.coalesce("item_key", F.lit(UNKNOWN_KEY)).cast(T.LongType()).alias("item_key"),
        F.coalesce("payment_method_key", F.lit(UNKNOWN_KEY)).cast(T.LongType()).alias("payment_method_key"),
        F.coalesce("location_key", F.lit(UNKNOWN_KEY)).cast(T.LongType()).alias("location_key"),
        "quantity",
        "price_per_unit",
        "total_spent",
        "is_total_reconciled",
        "total_spent_source",
    )
