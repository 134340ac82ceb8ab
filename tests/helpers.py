"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "stock_orders",
    "stock_details",
    "stock_dates",
    "cdn_log",
    "word_lines",
    "people_json",
    "topic_messages",
    "consumer_offsets",
    "relay_batches",
]


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).hex()
    return value


def multiset(rows) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
