"""Comparison of Spark results with DuckDB statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["subscriber_rows", "landing_files", "extract_lines"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def duck_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(df, data_dir: str, sql: str, check_columns: bool = True):
    """The Spark frame and the DuckDB query hold the same multiset of rows."""
    cols, expected = duck_rows(data_dir, sql)
    if check_columns:
        assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalise([tuple(r) for r in df.collect()])
    want = normalise(expected)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        lost = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {lost}")
