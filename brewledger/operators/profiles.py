"""Column profiles of the raw feed, the landing table and the clean layer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.functions.casts import as_text
from brewledger.functions.joins import small_side
from brewledger.functions.text import fold_label, strip_space
from brewledger.schema import MISSING_TOKENS, SALES_COLUMNS, SENTINELS, VALUE_COLUMNS


def _melt(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value: one row per cell of `columns` (values as they are)."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("_cell")
    ).select("_cell.*")


def token_profile(
    lines: DataFrame, columns: Sequence[str] = SALES_COLUMNS, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """column_name, token, cells: exact token matches per column; NULLs are not tokens.

    Cells are filtered to tokens before the shuffle, and the partial aggregation
    leaves at most columns x tokens rows per task.
    """
    cells = _melt(lines, columns).filter(F.col("value").isin(*tokens))
    return cells.groupBy("column_name", F.col("value").alias("token")).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("cells")
    )


def sentinel_profile(
    landed: DataFrame, columns: Sequence[str] = VALUE_COLUMNS, sentinels: Sequence[str] = SENTINELS
) -> DataFrame:
    """Per column: nulls, exact sentinels and look-alikes that survive cleaning, and row count.

    One scan computes every count with conditional aggregates.
    """
    error, unknown = sentinels
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        v = F.col(c)
        folded = F.upper(strip_space(v))
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(v == error).alias(f"{c}__error"),
            F.count_if(v == unknown).alias(f"{c}__unknown"),
            F.count_if(~v.isin(*sentinels) & folded.isin(*sentinels)).alias(f"{c}__look"),
        ]
    wide = landed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").cast(T.LongType()).alias("null_cells"),
                F.col(f"{c}__error").cast(T.LongType()).alias("error_cells"),
                F.col(f"{c}__unknown").cast(T.LongType()).alias("unknown_cells"),
                F.col(f"{c}__look").cast(T.LongType()).alias("lookalike_cells"),
                F.col("_rows").cast(T.LongType()).alias("rows"),
            )
            for c in columns
        ]
    )
    return wide.select(F.explode(rows).alias("_r")).select("_r.*")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: non_null, distinct_values, min_value and max_value rendered as text.

    Minimum and maximum follow the column's own type order; decimals keep their
    scale and dates are written yyyy-MM-dd.  Distinct counts are exact.  Each
    column is read and grouped on its own, which exchanges its distinct values
    with their counts and nothing of the other columns.
    """
    return reduce(DataFrame.unionByName, [_profile_of(df, field) for field in df.schema.fields])


def _profile_of(df: DataFrame, field: T.StructField) -> DataFrame:
    value = F.col("value")
    values = df.select(F.col(f"`{field.name}`").alias("value")).filter(value.isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("_rows"))
    return values.agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_values"), F.min(value).alias("_min"), F.max(value).alias("_max")
    ).select(
        F.lit(field.name).alias("column_name"),
        F.coalesce("_rows", F.lit(0)).cast(T.LongType()).alias("non_null"),
        F.col("_values").cast(T.LongType()).alias("distinct_values"),
        as_text(F.col("_min"), field.dataType).alias("min_value"),
        as_text(F.col("_max"), field.dataType).alias("max_value"),
    )


def colliding_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` has other spellings elsewhere, apart from white space and case.

    For columns with about as many values as rows, such as keys: each folded value
    is reduced to its smallest and largest spelling, so every value is exchanged once.
    """
    folded = fold_label(F.col(column))
    ends = df.groupBy(folded.alias("_folded")).agg(F.min(column).alias("_least"), F.max(column).alias("_most"))
    several = ends.filter(F.col("_least") != F.col("_most")).select("_folded").checkpoint()
    return df.withColumn("_folded", folded).join(small_side(several), "_folded", "left_semi").drop("_folded")


def spelling_groups(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Stored spellings of `column` that collide once stripped of white space and lower-cased.

    One row per non-empty folded value (within each group `by`) with two or more distinct spellings:
    normalized, spellings (sorted by code point) and rows holding any of them.
    Rows are counted per stored spelling first, so a frequent label is a single row per task afterwards.
    """
    per_spelling = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, fold_label(F.col(column)).alias("normalized"), F.col(column).alias("_s"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("normalized") != "")
    )
    groups = per_spelling.groupBy(*by, "normalized").agg(
        F.array_sort(F.collect_list("_s")).alias("spellings"),
        F.sum("_rows").cast(T.LongType()).alias("rows"),
    )
    return groups.filter(F.size("spellings") >= 2)


def label_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Colliding spellings in each of `columns`, from one pass: attribute and the columns of spelling_groups."""
    labels = _melt(df, columns).withColumnRenamed("column_name", "attribute")
    return spelling_groups(labels, "value", by=["attribute"])
