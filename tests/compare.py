"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("team_ids", "payroll_tables", "schedule_endpoint", "schedule_responses", "completed_predictions")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_scalar)
    return out


def _scalar(v):
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    return v


def _missing(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def _key(v):
    if _missing(v):
        return (0, "")
    if isinstance(v, (float, int)) and not isinstance(v, bool):
        return (1, f"{float(v):.6e}")
    return (1, str(v))


def _same(a, b, tol: float) -> bool:
    na, nb = _missing(a), _missing(b)
    if na or nb:
        return na and nb
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, tol: float = 1e-9) -> int:
    """Both results hold the same multiset of rows (column names must match)."""
    got = _normalize(spark_df.toPandas())
    want = _normalize(duckdb_result(sql, tables_dir))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    rows_got = sorted((tuple(r) for r in got.astype(object).itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    rows_want = sorted((tuple(r) for r in want.astype(object).itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    for g, w in zip(rows_got, rows_want):
        for col, a, b in zip(got.columns, g, w):
            assert _same(a, b, tol), f"column {col}: {a!r} != {b!r}\nrow got  {g}\nrow want {w}"
    return len(got)
