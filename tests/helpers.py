"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(list(df.columns), key=lambda s: s.map(_text).astype(str), na_position="first").reset_index(drop=True)


def assert_same(spark_df: pd.DataFrame, oracle: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-9) -> None:
    assert list(spark_df.columns) == list(oracle.columns), (list(spark_df.columns), list(oracle.columns))
    assert len(spark_df) == len(oracle), (len(spark_df), len(oracle))
    a, b = _sorted(spark_df), _sorted(oracle)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yf = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            assert np.array_equal(np.isnan(xf), np.isnan(yf)), c
            ok = ~np.isnan(xf)
            assert np.allclose(xf[ok], yf[ok], rtol=rtol, atol=atol), c
        else:
            xs, ys = x.map(_text), y.map(_text)
            assert list(xs) == list(ys), c


def _text(v):
    if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_text(e) for e in v])
    return str(v)
