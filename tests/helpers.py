"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_rows_close(got, want, rel: float = 1e-7, abs_tol: float = 1e-7):
    """Rows equal as multisets, floats compared with a tolerance."""
    g = normalise(got, 12)
    w = normalise(want, 12)
    assert len(g) == len(w), f"{len(g)} rows != {len(w)} rows"
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
