"""Run a query in Spark and its reference SQL in DuckDB, and compare."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat") \
                and not isinstance(s.dropna().iloc[0], str):
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
    return df


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rtol: float = 1e-6) -> list[str]:
    """Multiset comparison with a tolerance on floats; returns problems."""
    a, b = _norm(spark_df), _norm(duck_df)
    problems = []
    if sorted(a.columns) != sorted(b.columns):
        return [f"columns differ: {sorted(a.columns)} vs {sorted(b.columns)}"]
    b = b[list(a.columns)]
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} vs {len(b)}"]
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    keys = [c for c in a.columns if c not in floats]
    a = a.sort_values(keys + floats, na_position="first").reset_index(drop=True)
    b = b.sort_values(keys + floats, na_position="first").reset_index(drop=True)
    for c in keys:
        x, y = a[c].astype(object), b[c].astype(object)
        bad = ~((x == y) | (x.isna() & y.isna()))
        if bad.any():
            i = int(np.argmax(bad.to_numpy()))
            problems.append(f"{c}: {int(bad.sum())} differ, e.g. {x.iloc[i]!r} vs {y.iloc[i]!r}")
    for c in floats:
        x, y = a[c].astype(float).to_numpy(), b[c].astype(float).to_numpy()
        ok = (np.isnan(x) & np.isnan(y)) | (np.abs(x - y) <= rtol * np.maximum(1.0, np.abs(y)))
        if not ok.all():
            i = int(np.argmax(~ok))
            problems.append(f"{c}: {int((~ok).sum())} differ, e.g. {x[i]!r} vs {y[i]!r}")
    return problems
