"""Missing-value tokens, sentinels and key validity as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewledger.schema import MISSING_TOKENS

# Java regex: a string made only of Unicode white space (spaces, tabs, line breaks,
# no-break and other Unicode spaces), including the empty string.
BLANK_PATTERN = r"(?U)^\s*$"


def null_if_in(column: Column, values: Iterable[str]) -> Column:
    """The column, or NULL where it equals one of `values` exactly."""
    return F.when(~column.isin(*values), column)


def null_tokens(df: DataFrame, tokens: Iterable[str], columns: Iterable[str]) -> DataFrame:
    """Replace exact matches of `tokens` with NULL in `columns`; other values stay byte for byte."""
    tokens = tuple(tokens)
    return df.withColumns({c: null_if_in(F.col(c), tokens) for c in columns})


def is_invalid_key(key: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when a key is NULL, only white space, or a missing-value token.

    A key with text and padding, such as ' TXN_1', is valid.
    """
    return key.isNull() | key.rlike(BLANK_PATTERN) | key.isin(*tuple(tokens))
