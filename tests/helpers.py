"""Comparison helpers: run reference SQL in DuckDB and compare with Spark output."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["records", "predictions", "run_files", "search_folds", "models", "model_terms",
          "topics", "lexicon"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(df: pd.DataFrame, cols):
    return [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 9) if isinstance(x, float) else
                                                   (str(x) if isinstance(x, list) else x)))
                 for x in row)


def assert_same(spark_df, expected: pd.DataFrame, key=None, tol=1e-9, cols=None):
    """Spark DataFrame equals the pandas frame, as a multiset of rows."""
    got = spark_df.toPandas()
    cols = cols or list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    a = sorted(rows_of(got, cols), key=_key)
    b = sorted(rows_of(expected, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(u, v, tol) for u, v in zip(x, y)), f"rows differ:\n{x}\n{y}"
