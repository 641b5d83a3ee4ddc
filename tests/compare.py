"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) == 1):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _eq(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) \
            if pd.Timestamp(a).tzinfo is None and pd.Timestamp(b).tzinfo is None else pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, key: list[str]) -> int:
    """Spark rows equal DuckDB rows, matched on ``key``; returns the row count."""
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = {tuple(r[:len(key)]): r for r in _rows(got, key + [c for c in cols if c not in key])}
    w = {tuple(r[:len(key)]): r for r in _rows(want, key + [c for c in cols if c not in key])}
    assert len(g) == len(got), "key is not unique in the Spark result"
    assert set(g) == set(w), (sorted(set(g) - set(w))[:5], sorted(set(w) - set(g))[:5])
    names = key + [c for c in cols if c not in key]
    for k in g:
        for name, a, b in zip(names, g[k], w[k]):
            assert _eq(a, b), (k, name, a, b)
    return len(g)
