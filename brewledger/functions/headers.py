"""Header normalisation and the required sales columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewledger.functions.text import strip_space
from brewledger.schema import SALES_COLUMNS


def normalized_titles(header_line: Column) -> Column:
    """Split a raw header line on commas and normalise every title.

    Each title is stripped of surrounding white space, lower-cased and has each
    remaining space replaced by '_'.  Runs of spaces are not collapsed, so
    'Price  Per Unit' becomes 'price__per_unit'.  Nothing is dropped.
    """
    return F.transform(
        F.split(header_line, ",", -1),
        lambda t: F.regexp_replace(F.lower(strip_space(t)), " ", "_"),
    )


def missing_columns(titles: Column, required: Sequence[str] = SALES_COLUMNS) -> Column:
    """Required names absent from `titles`, in required order."""
    return F.filter(
        F.array(*[F.lit(c) for c in required]), lambda r: ~F.array_contains(titles, r)
    )


def extra_columns(titles: Column, required: Sequence[str] = SALES_COLUMNS) -> Column:
    """Titles that are not required, in header order; a repeated title repeats."""
    return F.filter(titles, lambda t: ~t.isin(*required))


def normalize_name(title: str) -> str:
    """One title normalised the way the loader matches columns: strip, lower-case, spaces to '_'."""
    return title.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """`df` with every column renamed by `normalize_name`."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def require_columns(df: DataFrame, required: Sequence[str] = SALES_COLUMNS) -> DataFrame:
    """The required columns in required order; fails naming every missing one.

    Extra columns are dropped.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(*required)
