"""Compare a Spark job with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["val_results", "speed_log", "trial_epochs", "trial_params", "run_manifests", "tune_manifests",
          "run_status", "images", "annotations", "categories", "file_index", "predictions"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _key(x):
    if isinstance(x, float):
        return (x is None, f"{x:.4f}")
    if isinstance(x, tuple):
        return (False, str(tuple(_key(y) for y in x)))
    return (x is None, str(x))


def rows(df: pd.DataFrame, cols) -> list:
    out = [tuple(_norm(r[c]) for c in cols) for _, r in df.iterrows()]
    return sorted(out, key=lambda t: tuple(_key(x) for x in t))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    """Same columns and the same multiset of rows (floats to 6 places, NaN as NULL)."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert cols == list(duck_df.columns), (cols, list(duck_df.columns))
    a, b = rows(got, cols), rows(duck_df, cols)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not diff, diff[:5]
