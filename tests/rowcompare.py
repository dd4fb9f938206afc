"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = [
    "bid_log_lines",
    "keyword_dict_lines",
    "city_dict_lines",
    "event_catalogue",
    "event_pages",
    "attendee_pages",
    "api_response_lines",
]


def normalize(value):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df) -> Counter:
    return Counter(normalize(tuple(r)) for r in df.collect())


def duckdb_rows(sql: str, folder: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return Counter(normalize(tuple(r)) for r in con.execute(sql).fetchall())


def difference(left: Counter, right: Counter, limit: int = 5) -> str:
    """A short description of rows only on one side ('' when equal)."""
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    if not only_left and not only_right:
        return ""
    return f"only in spark ({sum((left - right).values())}): {only_left}\nonly in sql ({sum((right - left).values())}): {only_right}"
