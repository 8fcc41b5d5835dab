"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "stock_prices",
    "quote_updates",
    "sector_map",
    "companies",
    "market_indices",
    "sector_indices",
    "macro_readings",
    "run_log",
]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def rows_of_spark(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def close(a, b, rtol=1e-9, atol=1e-10) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], rtol=1e-9, atol=1e-10, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    got = sorted(got, key=_sort_key)
    want = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        ok = len(g) == len(w) and all(close(x, y, rtol, atol) for x, y in zip(g, w))
        assert ok, f"{label}: row {i} differs:\n got  {g}\n want {w}"


def assert_matches_sql(df, folder: str, sql: str, columns: list[str] | None = None, **tol):
    columns = columns or df.columns
    con = duck(folder)
    assert_same_rows(rows_of_spark(df, columns), rows_of_duck(con, sql, columns), label=sql[:60], **tol)
