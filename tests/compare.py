"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "staged_invoices",
    "archive_blobs",
    "source_xml",
    "receipt_index",
    "tax_totals",
    "removal_keys",
    "run_ledger",
    "run_errors",
    "planned_runs",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(root: str, sql: str) -> Counter:
    con = duck(root)
    try:
        return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df, root: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(root, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
