"""Compare a Spark result with the same question asked of DuckDB.

Rows are compared as multisets: both sides are normalised (timestamps to
naive UTC, decimals to float, NaN to None), sorted, and checked cell by cell
with a small tolerance on floats.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUTS = ("log_events", "log_lines", "csv_events", "song_records", "song_files",
          "listener_dim", "json_paths", "quality_rules")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET default_null_order = 'nulls_first'")
    for name in INPUTS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, columns=None):
    cols = columns or df.columns
    got = sorted(spark_rows(df.select(*cols)), key=_key)
    want = sorted(duck_rows(con, f"SELECT {', '.join(cols)} FROM ({sql})"), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert abs(a - b) <= 1e-6 * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
