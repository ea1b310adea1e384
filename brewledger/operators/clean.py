"""The typed clean layer: sentinels to NULL, then strict casts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from brewledger.functions.casts import quote_ident, strict_cast_sql
from brewledger.functions.tokens import null_tokens
from brewledger.schema import CLEAN_TYPES, SALES_COLUMNS, SENTINELS, VALUE_COLUMNS


def scrub_sentinels(
    df: DataFrame, columns: Sequence[str] = VALUE_COLUMNS, sentinels: Sequence[str] = SENTINELS
) -> DataFrame:
    """NULL out exact, case-sensitive sentinels; 'error', ' ERROR' and 'Unknown Item' stay."""
    return null_tokens(df, sentinels, columns)


def _sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_select_list(
    columns: Sequence[str] = SALES_COLUMNS,
    types: Mapping[str, T.DataType] = CLEAN_TYPES,
    sentinels: Sequence[str] = SENTINELS,
    key: str = SALES_COLUMNS[0],
) -> list[str]:
    """SQL select items of the clean layer: scrub sentinels, then cast strictly."""
    listed = ", ".join(_sql_literal(s) for s in sentinels)
    items = []
    for c in columns:
        ident = quote_ident(c)
        scrubbed = ident if c == key else f"(CASE WHEN {ident} IN ({listed}) THEN NULL ELSE {ident} END)"
        expr = strict_cast_sql(scrubbed, c, types[c]) if c in types else scrubbed
        items.append(f"{expr} AS {ident}")
    return items


def clean_view_sql(source: str) -> str:
    """The clean layer as a SQL query over the table or view `source`."""
    return "SELECT " + ", ".join(clean_select_list()) + f" FROM {source}"


def clean_sales(landed: DataFrame, columns: Sequence[str] = SALES_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """Sentinels to NULL, then quantity to int, money to decimal(18,4) and the date to a date.

    Every row is kept; the key and the text columns are not trimmed or re-cased.
    A non-NULL value that does not parse fails the job.  Columns in `keep` follow unchanged.
    """
    return landed.selectExpr(*clean_select_list(columns), *keep)
