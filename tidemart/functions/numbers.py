"""Integer arithmetic with the truncating semantics of the warehouse's reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """``a div b`` truncated toward zero; NULL when ``b`` is 0 or NULL (never raises)."""
    return F.when(b != F.lit(0), F.call_function("div", a, b))


def ratio_or(a: Column, b: Column, when_zero: Column) -> Column:
    """``a div b``, or ``when_zero`` when the divisor is 0."""
    return F.when(b == F.lit(0), when_zero).otherwise(int_div(a, b))


def truncated_mean(total: Column, count: Column) -> Column:
    """Mean of integers truncated toward zero: ``total div count``, NULL when count is 0."""
    return int_div(total, count)


def percent_label(share: Column, digits: int = 2) -> Column:
    """A share as text rounded half away from zero, without trailing zeros, then ``%``.

    ``12.5`` gives ``'12.5%'``, ``100.0`` gives ``'100%'`` and NULL gives ``'%'``.
    """
    fixed = F.round(share, digits).cast(f"decimal(38,{digits})").cast("string")
    text = F.regexp_replace(fixed, r"\.?0+$", "") if digits > 0 else fixed
    return F.concat(F.coalesce(text, F.lit("")), F.lit("%"))
