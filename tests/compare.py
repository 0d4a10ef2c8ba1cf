"""Comparing a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA or v is np.ma.masked:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else _norm(pd.Timestamp(v))
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _same(x, y, rel) for x, y in zip(a, b)
        )
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, list) else str(x)) for x in row)


def assert_frames_match(spark_df, duck_pdf: pd.DataFrame, columns: list[str] | None = None, rel: float = 1e-9):
    """Assert the Spark DataFrame and the DuckDB result hold the same rows (any order)."""
    columns = columns or spark_df.columns
    got = sorted(rows(spark_df.toPandas(), columns), key=_sort_key)
    exp = sorted(rows(duck_pdf, columns), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not all(_same(x, y, rel) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
