"""Strict casts: a value that does not parse fails the job instead of becoming NULL.

Each cast is written once as a SQL expression, so the DataFrame clean layer and
the published clean view share one definition.  The failure is raised with
`raise_error`, so the casts behave the same with or without ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"



def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _fail_sql(value: str, column_name: str, sql_type: str) -> str:
    message = f"value does not parse in column {column_name}: ".replace("'", "\\'")
    return f"CAST(raise_error(concat('{message}', {value})) AS {sql_type})"


def strict_int_sql(value: str, column_name: str) -> str:
    """An integer literal as INT; decimals such as '2.0' and text fail (try_cast rejects them)."""
    return (
        f"CASE WHEN {value} IS NULL THEN CAST(NULL AS INT) "
        f"ELSE coalesce(try_cast({value} AS INT), "
        f"{_fail_sql(value, column_name, 'INT')}) END"
    )


def strict_decimal_sql(value: str, column_name: str, dtype: T.DecimalType) -> str:
    """A decimal literal as `dtype`; text and NaN fail."""
    t = f"DECIMAL({dtype.precision},{dtype.scale})"
    return (
        f"CASE WHEN {value} IS NULL THEN CAST(NULL AS {t}) "
        f"ELSE coalesce(try_cast({value} AS {t}), {_fail_sql(value, column_name, t)}) END"
    )


def strict_date_sql(value: str, column_name: str) -> str:
    """A date written as yyyy-MM-dd; other shapes and impossible dates such as 2023-02-30 fail."""
    return (
        f"CASE WHEN {value} IS NULL THEN CAST(NULL AS DATE) "
        f"ELSE coalesce(try_to_date({value}, '{DATE_FORMAT}'), "
        f"{_fail_sql(value, column_name, 'DATE')}) END"
    )


def strict_cast_sql(value: str, column_name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return strict_int_sql(value, column_name)
    if isinstance(dtype, T.DecimalType):
        return strict_decimal_sql(value, column_name, dtype)
    if isinstance(dtype, T.DateType):
        return strict_date_sql(value, column_name)
    return f"CAST({value} AS {dtype.simpleString()})"


def lenient_date(value: Column, fmt: str = DATE_FORMAT) -> Column:
    """The date when `value` is a valid yyyy-MM-dd date, else NULL."""
    return F.try_to_date(value, fmt)


def as_text(value: Column, dtype: T.DataType) -> Column:
    """Render a typed value as text: ints plainly, decimals with their scale, dates yyyy-MM-dd."""
    if isinstance(dtype, T.DateType):
        return F.date_format(value, DATE_FORMAT)
    return value.cast(T.StringType())
