"""Comparison helpers for result rows."""

from __future__ import annotations

from decimal import Decimal


def norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
