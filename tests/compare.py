"""Comparing a Spark result with the rows of a DuckDB query, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["lar_applications", "extract_files", "acs_payloads", "tract_centroids", "metro_lookup"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, tol: float = 1e-9) -> int:
    """Asserts the Spark rows equal the SQL rows in any order; returns the row count."""
    cols = spark_df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    con = duck(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want_raw = rel.fetchall()
    assert [n.lower() for n in names] == [c.lower() for c in cols], f"columns differ: {names} vs {cols}"
    want = sorted((tuple(_norm(v) for v in r) for r in want_raw), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"rows differ:\n spark {g}\n sql   {w}"
    return len(got)
