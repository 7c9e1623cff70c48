"""Comparing a Spark result with its SQL twin run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from bioscope.functions.schema import SOURCE_TABLES


def duck(release: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(release, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sortable(x):
    if isinstance(x, float):
        return float(f"{x:.6g}")
    if isinstance(x, tuple):
        return repr(tuple(_sortable(y) for y in x))
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _sortable(x)) for x in row)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(release: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(release)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)
    return cols, rows


def assert_same(df, release: str, sql: str) -> None:
    cols, expected = sql_rows(release, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)} expected"
    for g, e in zip(got, expected):
        assert same_value(g, e), f"row differs:\n  spark {g}\n  sql   {e}"
