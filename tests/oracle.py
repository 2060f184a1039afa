"""DuckDB oracle runner and result comparison used by the tests."""

from __future__ import annotations

import glob
import math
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


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).sql(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return round(v, digits) + 0.0
    return v


def rows(df: pd.DataFrame, digits: int = 6, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in df.itertuples(index=False, name=None)]
    if not ordered:
        out.sort(key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))
    return out


def spark_rows(sdf, digits: int = 6, ordered: bool = False) -> list[tuple]:
    pdf = pd.DataFrame([tuple(r) for r in sdf.collect()], columns=sdf.columns)
    return rows(pdf, digits, ordered)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def same_rows(got: list[tuple], want: list[tuple], tol: float = 1e-6):
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want)
           if len(g) != len(w) or not all(_close(a, b, tol) for a, b in zip(g, w))]
    assert not bad, bad[:5]


def assert_same(sdf, data_dir: str, sql: str, digits: int = 4, ordered: bool = False, tol: float = 1e-6):
    """Spark result equals the DuckDB result: same columns, rows matched after sorting."""
    expected = run_sql(data_dir, sql)
    assert list(sdf.columns) == list(expected.columns), (sdf.columns, list(expected.columns))
    pdf = pd.DataFrame([tuple(r) for r in sdf.collect()], columns=sdf.columns)
    same_rows(_pairs(pdf, digits, ordered), _pairs(expected, digits, ordered), tol)


def _pairs(df, digits, ordered):
    """Rows at full precision, ordered by their rounded form (or kept in order)."""
    full = [tuple(_norm(v, 12) for v in r) for r in df.itertuples(index=False, name=None)]
    if ordered:
        return full
    keyed = [(tuple((x is None, str(type(x)), round(x, digits) if isinstance(x, float) else (x if x is not None else 0))
                    for x in r), r) for r in full]
    keyed.sort(key=lambda t: t[0])
    return [r for _, r in keyed]
