"""Comparing a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("price_history", "profile_payloads", "news_payloads", "comparison_requests", "listings", "fx_rates")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``base`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in records]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, repr(round(v, 6))))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9):
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    got = rows_of(r for r in (tuple(x) for x in spark_df.collect()))
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert close(a, b, rel), f"{g} != {w}"


def assert_same_frames(got, want, rel: float = 1e-9):
    """Two Spark DataFrames hold the same multiset of rows (columns by name)."""
    got = got.select(*want.columns)
    a = rows_of(tuple(r) for r in got.collect())
    b = rows_of(tuple(r) for r in want.collect())
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    a.sort(key=_key)
    b.sort(key=_key)
    for g, w in zip(a, b):
        for x, y in zip(g, w):
            assert close(x, y, rel), f"{g} != {w}"
