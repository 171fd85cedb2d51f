"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLE_NAMES = ("responses", "devices", "links", "accounts", "link_archive", "send_log", "service_replies")


def normalize(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, int):
        return int(value)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()
    return Counter(tuple(normalize(v) for v in row) for row in rel)


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
