"""Comparison of a Spark result with a reference result, both as pandas frames."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _is_number(v) -> bool:
    return isinstance(v, (int, float, np.integer, np.floating)) and not isinstance(v, bool)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, (list, tuple, np.ndarray)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if _is_number(a) and _is_number(b):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _norm(v):
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
                rel: float = 1e-6, abs_: float = 1e-9) -> None:
    """Same columns (by name), same number of rows, and equal values row by row after
    sorting on ``keys`` (all non-floating columns by default)."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns),
                                                                list(expected.columns))
    cols = list(expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if keys is None:
        keys = [c for c in cols if not pd.api.types.is_float_dtype(expected[c])
                and expected[c].map(lambda v: not isinstance(v, (list, np.ndarray))).all()]
    def key(row):
        return tuple((v is None, str(v)) for v in (row[cols.index(k)] for k in keys))
    a = sorted(rows_of(actual, cols), key=key)
    e = sorted(rows_of(expected, cols), key=key)
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
