"""Date expressions: integer and text dates, calendar month gaps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_yyyymmdd(v: str | Column) -> Column:
    """An integer ``yyyymmdd`` as a date; NULL for NULL, 0, not eight digits, or no such day.

    Spark's date parser is strict (``20010230`` gives NULL) and ``try_to_date``
    never raises, so the rule holds with ANSI mode on or off.
    """
    v = F.col(v) if isinstance(v, str) else v
    return F.when(v.between(10000000, 99999999), F.try_to_date(v.cast("string"), "yyyyMMdd"))


def months_between_calendar(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 31 Jan to 1 Feb is one month."""
    return ((F.year(end) - F.year(start)) * F.lit(12) + (F.month(end) - F.month(start))).cast("int")


def years_between_calendar(start: Column, end: Column) -> Column:
    """Year boundaries crossed from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)).cast("int")
