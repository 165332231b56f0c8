"""Comparison of result sets from Spark and DuckDB."""

from __future__ import annotations

import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x) if isinstance(x, float) else str(x)) for x in row)


def close(a, b, rel: float = 1e-9, wei: int = 1) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        a, b = Decimal(a), Decimal(b)
        return abs(a - b) <= wei + Decimal(rel) * max(abs(a), abs(b))
    return a == b


def assert_same_rows(got, want, key_columns: int | None = None, rel: float = 1e-9, wei: int = 1):
    """Rows equal as multisets; doubles within ``rel``, decimals within
    ``wei`` plus ``rel``.  Rows are matched after sorting on the first
    ``key_columns`` columns (all when None)."""
    got = [tuple(_norm(x) for x in r) for r in got]
    want = [tuple(_norm(x) for x in r) for r in want]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    k = key_columns
    got.sort(key=lambda r: _key(r[:k] if k else r))
    want.sort(key=lambda r: _key(r[:k] if k else r))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(close(a, b, rel, wei) for a, b in zip(g, w)), f"{g} != {w}"
