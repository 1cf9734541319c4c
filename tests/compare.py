"""Compare Spark results with DuckDB reference queries as row multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("fire_calls", "call_csv_lines", "product_revenue", "post_json_lines", "call_arrivals")


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], tol: float = 1e-6) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted(got, key=lambda r: _key(tuple(_norm(v) for v in r)))
    w = sorted(want, key=lambda r: _key(tuple(_norm(v) for v in r)))
    for a, b in zip(g, w):
        assert len(a) == len(b), (a, b)
        assert all(_close(x, y, tol) for x, y in zip(a, b)), (a, b)
