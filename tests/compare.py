"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = ["tickers", "job_runs", "fetch_responses", "raw_snapshots", "object_events",
                  "refined_quotes", "catalog_partitions"]


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a DuckDB statement over the folder's tables (NULL stays None)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    rows = cur.fetchall()
    return [d[0] for d in cur.description], rows


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_rows_equal(got: list[tuple], want: list[tuple], float_tol: float = 1e-9) -> None:
    got = sorted((tuple(norm(x) for x in r) for r in got), key=_sort_key)
    want = sorted((tuple(norm(x) for x in r) for r in want), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: got {len(got)} vs want {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if math.isinf(x) or math.isinf(y):
                    assert x == y, (a, b)
                else:
                    assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)


def assert_same_rows(spark_df, sql: str, folder: str, float_tol: float = 1e-9) -> int:
    """Assert a Spark DataFrame and a DuckDB statement return the same multiset of rows."""
    names, want = duckdb_rows(sql, folder)
    assert names == list(spark_df.columns), f"columns differ: duckdb {names} vs spark {spark_df.columns}"
    got = rows_of(spark_df)
    assert_rows_equal(got, want, float_tol)
    return len(got)
