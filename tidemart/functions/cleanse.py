"""Cleansing expressions for names, codes, keys and amounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemart.functions.codes import COUNTRY, NOT_AVAILABLE
from tidemart.functions.numbers import int_div


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces (other whitespace is kept)."""
    return F.trim(col(c))


def decode(c: str | Column, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Upper-case and trim a code, then look it up; anything else, NULL included, is ``default``."""
    key = F.upper(trim_spaces(c))
    out = None
    for code, label in mapping.items():
        out = (F.when(key == F.lit(code), F.lit(label)) if out is None
               else out.when(key == F.lit(code), F.lit(label)))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def normalize_country(c: str | Column, mapping: Mapping[str, str] = COUNTRY,
                      default: str = NOT_AVAILABLE) -> Column:
    """Known country codes become names; blank or NULL is ``default``; anything else passes trimmed."""
    t = trim_spaces(c)
    key = F.upper(t)
    out = F.when(t.isNull() | (t == F.lit("")), F.lit(default))
    for code, name in mapping.items():
        out = out.when(key == F.lit(code), F.lit(name))
    return out.otherwise(t)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any letter case."""
    c = col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()),
                  F.substring(c, n + 1, 1 << 30)).otherwise(c)


def remove_all(c: str | Column, sep: str) -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(col(c), F.lit(sep), F.lit(""))


def category_id(product_key: str | Column, width: int = 5) -> Column:
    """Leading category code of a raw product key with ``-`` turned into ``_``."""
    return F.translate(F.substring(col(product_key), 1, width), "-", "_")


def product_number(product_key: str | Column, start: int = 7) -> Column:
    """Product number: the raw product key from character ``start`` onward."""
    return F.substring(col(product_key), start, 1 << 30)


def prefer(master: str | Column, fallback: str | Column, missing: str = NOT_AVAILABLE) -> Column:
    """``master`` unless it is ``missing`` or NULL, then ``fallback``, then ``missing``."""
    m = col(master)
    return F.when(m.isNotNull() & (m != F.lit(missing)), m).otherwise(
        F.coalesce(col(fallback), F.lit(missing)))


def repaired_sales(sales: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Sales amount recomputed as quantity x |price| when missing, not positive or inconsistent.

    Reads only the raw values of the line. Computed in 64-bit so that no input
    can overflow; a result outside the 32-bit range becomes NULL.
    """
    s, q, p = col(sales).cast("bigint"), col(quantity).cast("bigint"), col(price).cast("bigint")
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (expected.isNotNull() & (s != expected))
    return F.when(bad, expected).otherwise(s).try_cast("int")


def repaired_price(sales: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Unit price recomputed as raw sales div quantity (truncated) when missing or not positive.

    A zero or missing quantity, or missing sales, leaves the repaired price NULL.
    """
    s, q, p = col(sales).cast("bigint"), col(quantity).cast("bigint"), col(price)
    return F.when(p.isNull() | (p <= 0), int_div(s, q).try_cast("int")).otherwise(p)
