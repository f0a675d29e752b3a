"""Comparison of query results as multisets of rows, for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from collections.abc import Iterable, Sequence


def normalize(value, digits: int = 9):
    """A comparable form of one value: dates and times as ISO text, numbers rounded."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value) if value != value.to_integral_value() else int(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) if value != int(value) or abs(value) > 2**53 else int(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalize_rows(rows: Iterable[Sequence], digits: int = 9) -> list[tuple]:
    return [tuple(normalize(v, digits) for v in r) for r in rows]


def multiset_diff(left: Iterable[Sequence], right: Iterable[Sequence], digits: int = 9):
    """Rows only in ``left`` and rows only in ``right`` (with multiplicity)."""
    a, b = Counter(normalize_rows(left, digits)), Counter(normalize_rows(right, digits))
    return list((a - b).elements()), list((b - a).elements())
