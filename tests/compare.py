"""Multiset comparison of Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("purchases", "menu", "members", "enrolments", "menu_updates", "purchase_uploads")


def duckdb_views(table_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.01"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return round(value, 6)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def duck_columns(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(sql).description]


def multiset_diff(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).items())[:limit]
    missing = list((w - g).items())[:limit]
    return f"rows got={len(got)} want={len(want)}; unexpected={extra}; missing={missing}"


def assert_same_multiset(got: list[tuple], want: list[tuple]) -> None:
    assert Counter(got) == Counter(want), multiset_diff(got, want)
