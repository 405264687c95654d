"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for file in sorted(os.listdir(folder)):
        path = os.path.join(folder, file, "*.parquet" if os.path.isdir(os.path.join(folder, file)) else "").rstrip("/")
        con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, int):
        return value
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in rows)


def assert_same(spark_df, sql: str, folder: str) -> int:
    cols, expected = duckdb_rows(sql, folder)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())}; extra {extra}; missing {missing}")
    return sum(got.values())
