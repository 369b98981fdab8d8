"""Search patterns for listings.

A search term is a ``LIKE`` pattern wrapped in ``%``: ``%`` and ``_`` inside it are
wildcards and matching ignores case. A backslash escapes ``%``, ``_`` or another backslash;
before any other character it is dropped, so ``\\x`` matches a literal ``x``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_pattern(term: str) -> str:
    """The ``%term%`` pattern with backslashes normalised for Spark's ``ilike``."""
    out: list[str] = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            nxt = term[i + 1] if i + 1 < len(term) else None
            if nxt is None:
                out.append("\\")  # escapes the closing %
            elif nxt in "%_\\":
                out.append("\\" + nxt)
                i += 1
            # any other escaped character stands for itself
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def matches_any(term: str | None, columns: list[str]) -> Column | None:
    """``ilike`` of the term ORed over columns; ``None`` when there is nothing to filter."""
    if term is None or term == "":
        return None
    pattern = contains_pattern(term)
    tests = [F.coalesce(F.col(c).ilike(pattern), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, tests)


def blank(col: Column) -> Column:
    """True when a text value is null or empty (not trimmed)."""
    return col.isNull() | (col == F.lit(""))
