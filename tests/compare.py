"""Comparing Spark results with DuckDB reference queries as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck_tables(data_dir: str, names) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each Parquet table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_bag(actual, expected, rel=1e-9, abs_=1e-9, ordered=False):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, e)), f"row {i}: {a} != {e}"
