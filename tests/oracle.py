"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime

import duckdb

TABLES = ("accidents", "connection_lines", "run_reports")


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return round(v, digits) + 0.0
    if hasattr(v, "is_finite"):
        return round(float(v), digits) + 0.0
    if isinstance(v, datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v, 3))) for v in row)


def assert_same_rows(df, sql: str, tables_dir: str, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same column names, and equal rows as multisets, doubles compared with a tolerance."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    actual = [tuple(_norm(v, 12) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v, 12) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if normalized(actual) == normalized(expected):
        return
    a, e = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
