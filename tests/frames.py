"""Helpers to compare a Spark result with an expected DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ratings", "rating_lines", "movies", "item_factors", "user_factors", "target_users", "orders", "lineitem")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def expected(folder: str, sql: str) -> pd.DataFrame:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols)


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if v is pd.NaT or (v is not None and not isinstance(v, (str, bytes, tuple)) and pd.isna(v)):
        return None
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 6))
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (1, v) if isinstance(v, (int,)) else (3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_matches(spark_df, want: pd.DataFrame, tol: float = 1e-9) -> None:
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want_rows = [tuple(_norm(v) for v in r) for r in want.itertuples(index=False, name=None)]
    assert list(spark_df.columns) == list(want.columns)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    got_rows.sort(key=_sort_key)
    want_rows.sort(key=_sort_key)
    for g, w in zip(got_rows, want_rows):
        assert _close(g, w, tol), (g, w)
