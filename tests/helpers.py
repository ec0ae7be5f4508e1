"""Comparison helpers: Spark results against DuckDB reference SQL or Python brute force."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("quote_snapshots", "quote_payloads", "watchlist")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and s.map(lambda v: type(v).__name__ == "date").any():
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert(None)
            s = s.astype("datetime64[us]")
        out[c] = s
    return out


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    keyed = df.astype(object).where(df.notna(), None).astype(str)
    order = keyed.sort_values(list(df.columns)).index
    return df.loc[order].reset_index(drop=True)


def assert_frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same columns, same rows in any order; floats equal within ``tol`` (relative or absolute)."""
    a, e = normalise(actual), normalise(expected)
    assert list(a.columns) == list(e.columns), (list(a.columns), list(e.columns))
    assert len(a) == len(e), (len(a), len(e))
    a, e = _sorted(a), _sorted(e)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            ok = np.isclose(
                x.astype(float), y.astype(float), rtol=tol, atol=tol, equal_nan=True
            )
        else:
            xs = x.astype(object).where(x.notna(), None).astype(str)
            ys = y.astype(object).where(y.notna(), None).astype(str)
            ok = (xs == ys).to_numpy()
        bad = int((~ok).sum())
        assert bad == 0, f"column {c}: {bad} rows differ\n{pd.concat([x[~ok], y[~ok]], axis=1).head()}"


def assert_matches_sql(spark_df, source_dir: str, sql: str) -> None:
    expected = duck(source_dir).execute(sql).df()
    assert_frames_equal(spark_df.toPandas(), expected)
