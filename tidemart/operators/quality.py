"""Data-quality checks and inspection queries.

Each ``check_*`` function returns the offending rows, so an empty result is a
pass. All of them are filters, aggregations or joins that Spark runs in
parallel; the summary only counts rows per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.cleanse import prefer, trim_spaces
from tidemart.functions.dates import date_from_yyyymmdd
from tidemart.operators.joins import lookup_join, semi_join_on_distinct
from tidemart.operators.star import current_product_rows, enriched_customers

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that occur on more than one row, plus NULL when any row lacks a key, with counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col(key).isNull())


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` that occur on more than one row, with counts; NULL is one value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def any_null(cols: Sequence[str]) -> Column:
    """True where any of ``cols`` is NULL."""
    return reduce(or_, (F.col(c).isNull() for c in cols))


def untrimmed(col: str) -> Column:
    """True where a value has leading or trailing U+0020 spaces."""
    return F.col(col) != trim_spaces(col)


def missing_or_negative(col: str) -> Column:
    """True where a value is NULL or below zero."""
    return F.col(col).isNull() | (F.col(col) < 0)


def out_of_order(start: str, end: str) -> Column:
    """True where ``end`` lies strictly before ``start`` (both present)."""
    return F.col(end) < F.col(start)


def unreal_date(col: str) -> Column:
    """True where an integer is not a real ``yyyymmdd`` date; NULL is none and not reported."""
    return F.col(col).isNotNull() & date_from_yyyymmdd(col).isNull()


def out_of_range(col: str, low: dt.date | str, high: dt.date | str) -> Column:
    """True where a date is before ``low`` or after ``high``."""
    return (F.col(col) < F.lit(low).cast("date")) | (F.col(col) > F.lit(high).cast("date"))


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL."""
    return df.where(any_null(cols))


def check_whitespace(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value has leading or trailing U+0020 spaces."""
    return df.where(untrimmed(col))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is missing or below zero."""
    return df.where(missing_or_negative(col))


def check_date_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that end strictly before they start (both present)."""
    return df.where(out_of_order(start, end))


def check_int_dates(df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per row and integer date column whose value is not a real ``yyyymmdd`` date.

    Columns are unpivoted with ``stack`` inside the scan's projection, so the
    check is one pass with no shuffle.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = df.select(*keep, F.expr(f"stack({len(cols)}, {pairs}) as (date_column, raw_value)"))
    return long.where(unreal_date("raw_value"))


def check_date_range(df: DataFrame, col: str, low: dt.date | str, high: dt.date | str) -> DataFrame:
    """Rows whose date is before ``low`` or after ``high``; NULL dates are not reported."""
    return df.where(out_of_range(col, low, high))


def check_orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` is NULL or matches no dimension row."""
    keys = dim.select(F.col(key).alias("__dim_key"))
    return lookup_join(fact, keys, key, "__dim_key", how="left_anti")


def check_customer_join_fanout(customers: DataFrame, demographics: DataFrame,
                               locations: DataFrame) -> DataFrame:
    """Customer ids that occur on more than one row after the two ERP joins."""
    return repeated_values(enriched_customers(customers, demographics, locations), "cst_id")


def check_single_current(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product numbers with more than one current row after the category join."""
    return repeated_values(current_product_rows(products, categories), "product_number")


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct combinations of ``cols`` (NULL is one value)."""
    return df.select(*cols).distinct()


def gender_reconciliation(customers: DataFrame, demographics: DataFrame,
                          locations: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender, merged gender) over the joined customers."""
    joined = enriched_customers(customers, demographics, locations)
    return (joined.select("cst_gndr", "gen", prefer("cst_gndr", "gen").alias("gender")).distinct()
            .orderBy(F.col("cst_gndr").asc_nulls_first(), F.col("gen").asc_nulls_first()))


def products_with_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Product versions whose product number occurs in the sales lines."""
    hit = semi_join_on_distinct(products, sales, "prd_key", "sls_prd_key", how="left_semi")
    return hit.select("prd_id", "cat_id", "prd_key", "prd_nm")


def products_missing_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions whose category id is NULL or not in the category table."""
    ids = categories.select(F.col("id").alias("__id")).where(F.col("__id").isNotNull()).distinct()
    return lookup_join(products, ids, "cat_id", "__id", how="left_anti").select("prd_id", "cat_id", "prd_key")


def preview(df: DataFrame, order: Sequence[Column], n: int = 1000, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in a total ``order``, numbered 1..n.

    ``orderBy().limit()`` plans a per-task top-n followed by one merge of at
    most n rows per task; the numbering window then sees at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)


def lookup_rows(df: DataFrame, key: str, value) -> DataFrame:
    """Every row whose ``key`` equals ``value`` (pushed down into the scan)."""
    return df.where(F.col(key) == F.lit(value))


def table_changes(now: DataFrame, after: DataFrame) -> DataFrame:
    """One row that counts the rows of ``now`` which ``after`` keeps, adds and removes.

    Rows are equal when all columns are, NULL included; a repeated row counts as often as it occurs.
    One aggregation over both tables, combined before the exchange.
    """
    both = (now.withColumn("__now", F.lit(1)).withColumn("__after", F.lit(0))
            .unionByName(after.withColumn("__now", F.lit(0)).withColumn("__after", F.lit(1))))
    counts = both.groupBy(*now.columns).agg(F.sum("__now").alias("__now"), F.sum("__after").alias("__after"))
    more = F.col("__after") - F.col("__now")
    measures = {"rows_now": F.col("__now"), "rows_after": F.col("__after"), "unchanged": F.least("__now", "__after"),
                "added": F.greatest(more, F.lit(0)), "removed": F.greatest(-more, F.lit(0))}
    return counts.agg(*(F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in measures.items()))


def _one_row_per_check(counts: DataFrame) -> DataFrame:
    """``check_name`` and ``failed_rows`` from a single row with one column per check."""
    pairs = ", ".join(f"'{name}', coalesce(`{name}`, 0L)" for name in counts.columns)
    return counts.select(F.expr(f"stack({len(counts.columns)}, {pairs}) as (check_name, failed_rows)"))


def count_failures(df: DataFrame, checks: Mapping[str, Sequence[Column]],
                   keys: Mapping[str, str] | None = None) -> DataFrame:
    """Failures of all row checks of a table, counted in one scan: ``check_name``, ``failed_rows``.

    A check is a list of conditions, and a row counts once for each that is true. ``keys`` names
    at most one check that a column is a primary key; it counts what :func:`check_primary_key`
    returns. Rows are then counted per key first, with every other check beside.
    """
    counts = {name: reduce(add, (F.count_if(condition) for condition in conditions)) for name, conditions in checks.items()}
    if not keys:
        return _one_row_per_check(df.agg(*(count.alias(name) for name, count in counts.items())))
    (key_check, key), = keys.items()
    per_key = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__rows"),
                                                        *(count.alias(name) for name, count in counts.items()))
    repeated = F.count_if((F.col("__rows") > 1) | F.col("__key").isNull())
    return _one_row_per_check(per_key.agg(repeated.alias(key_check), *(F.sum(name).alias(name) for name in counts)))


def count_orphans(fact: DataFrame, dims: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Fact rows without a row in each dimension, counted in one pass: ``check_name``, ``failed_rows``.

    ``dims`` maps a check to a dimension and its key column. Lines are counted per key before
    they meet the dimensions' keys; a NULL key is an orphan, as in :func:`check_orphans`.
    """
    pairs = ", ".join(f"'{name}', `{key}`" for name, (_, key) in dims.items())
    lines = (fact.select(F.expr(f"stack({len(dims)}, {pairs}) as (check_name, key)"))
             .groupBy("check_name", "key").agg(F.count(F.lit(1)).alias("lines")))
    known = reduce(DataFrame.unionByName, (dim.select(F.lit(name).alias("check_name"), F.col(key).alias("key"))
                                           for name, (dim, key) in dims.items()))
    orphans = lines.join(known, ["check_name", "key"], "left_anti")
    return _one_row_per_check(orphans.agg(*(F.sum(F.when(F.col("check_name") == name, F.col("lines"))).alias(name)
                                            for name in dims)))


def count_rows(checks: Mapping[str, DataFrame]) -> DataFrame:
    """The number of rows that each check returns: ``check_name``, ``failed_rows``."""
    return reduce(DataFrame.unionByName, (
        df.agg(F.count(F.lit(1)).alias("failed_rows")).select(F.lit(name).alias("check_name"), "failed_rows")
        for name, df in checks.items()))


def summarize_checks(counts: Sequence[DataFrame]) -> DataFrame:
    """One row per check: its name, the number of failed rows and whether that is zero.

    All counts are one union, so Spark runs them in one job.
    """
    return reduce(DataFrame.unionByName, counts).withColumn("passed", F.col("failed_rows") == 0)
