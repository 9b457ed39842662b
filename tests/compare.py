"""Row-set comparison with a relative tolerance on floating-point values."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) or not math.isnan(v) else "nan")
                 for v in (_norm(x) for x in row))


def same_value(a, b, rel=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    return a == b


def assert_same_rows(got, want, key_len: int, rel=1e-9):
    """Compare two row lists keyed by their first ``key_len`` values."""
    g = {tuple(_norm(v) for v in r[:key_len]): r for r in got}
    w = {tuple(_norm(v) for v in r[:key_len]): r for r in want}
    assert len(g) == len(got), "duplicate keys in result"
    assert g.keys() == w.keys(), (sorted(g.keys() - w.keys(), key=_key)[:5], sorted(w.keys() - g.keys(), key=_key)[:5])
    for k in w:
        assert len(g[k]) == len(w[k])
        assert all(same_value(a, b, rel) for a, b in zip(g[k], w[k])), (k, g[k], w[k])
