"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

INPUT_TABLES = [
    "price_history", "vendor_bars", "symbol_directory", "company_profiles", "fetch_attempts", "train_windows",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_rows, expected_rows, columns=None):
    got = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    want = sorted([tuple(_norm(v) for v in r) for r in expected_rows], key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{columns}: {g} != {w}"
