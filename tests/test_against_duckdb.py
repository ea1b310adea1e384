"""Every job that has a DuckDB statement returns the same rows as that statement."""

import pytest

from brewledger.plans import jobs, sql
from tests.helpers import duckdb_rows, rows

# Jobs that write many tables run on the small folder only.
HEAVY = {"resume_ingest_after_stop"}


@pytest.mark.parametrize("name", sql.available())
def test_small_tables(spark, small_dir, name):
    got = rows(getattr(jobs, name)(spark, small_dir).collect())
    assert got == duckdb_rows(small_dir, sql.statement(name))


@pytest.mark.parametrize(
    "name",
    [n for n in sql.available() if n not in HEAVY],
)
def test_odd_tables(spark, odd_dir, name):
    """The odd copy has NULL keys in the feed, repeated rows and repeated keys."""
    got = rows(getattr(jobs, name)(spark, odd_dir).collect())
    assert got == duckdb_rows(odd_dir, sql.statement(name))
