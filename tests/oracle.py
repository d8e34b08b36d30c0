"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("price_panel", "universe", "feed_rows", "feed_files", "fetch_runs")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> int:
    """Spark rows equal DuckDB rows, as multisets, up to float tolerance."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, e)), (g, e)
    return len(got)
