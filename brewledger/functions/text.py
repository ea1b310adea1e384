"""String normalisations used to compare labels and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(value: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(value, _EDGE_SPACE, "")


def trim_blanks(value: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other space stay."""
    return F.trim(value)


def fold_label(value: Column) -> Column:
    """Strip surrounding white space and lower-case: the form in which spellings collide."""
    return F.lower(strip_space(value))
