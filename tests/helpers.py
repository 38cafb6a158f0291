"""Comparison helpers for query results."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised_rows(rows) -> list:
    """Rows as tuples with floats rounded, sorted with nulls first."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is not None, str(x)) for x in r))


def assert_same_rows(actual, expected, rel=1e-9):
    a, e = normalised_rows(actual), normalised_rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
