"""Helpers shared by the tests: compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = [
    "tv_series", "tv_shows", "tv_crawls", "pizza_orders", "order_details", "pizzas", "pizza_types", "patients",
    "word_lines", "posts", "feed_messages", "flight_events", "airports",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLE_NAMES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(row) for row in df.collect()]


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(df, sql: str, folder: str) -> None:
    """The Spark frame and the DuckDB query give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    left, right = as_multiset(s_rows), as_multiset(d_rows)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(
            f"{sum(left.values())} Spark rows vs {sum(right.values())} DuckDB rows;"
            f" only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
