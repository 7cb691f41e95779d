"""Helpers shared by the tests: the data folders, DuckDB reference runs and multiset comparison."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("bid_feed", "exchange_rates", "motels", "bid_file_lines")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def run_reference(sql: str, folder: str) -> list[tuple]:
    """Run reference SQL with DuckDB over the tables of ``folder``, registered as views."""
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        return [tuple(row) for row in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return float(f"{value:.10g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value else "NaN"
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    """Empty when both are equal as multisets, else a short description of the difference."""
    e, a = normalize(expected), normalize(actual)
    if e == a:
        return ""
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"expected {sum(e.values())} rows, got {sum(a.values())}; missing {missing}; unexpected {extra}"
