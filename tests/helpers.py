"""Comparison helpers shared by the tests."""

from __future__ import annotations

import decimal

import duckdb

SOURCE_TABLES = ("feed_files", "pos_batches", "landed_sales", "sales_corrections")


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def rows(records) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duckdb_rows(folder: str, statement: str) -> list[tuple]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return rows(con.execute(statement).fetchall())
