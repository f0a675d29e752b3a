"""Margins, cohorts, delivery changes and resumed refreshes against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidemart.operators import customers as CU
from tidemart.operators import products as PR
from tidemart.operators import quality as Q
from tidemart.plans import loads
from tidemart.plans.warehouse import Warehouse, WarehouseLoadError
from tidemart.sources.tables import read_parquet_table

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lines_are_costed_at_the_version_of_their_day(spark):
    products = spark.createDataFrame(
        [(1, "P", 10, D(2000, 5, 1)), (2, "P", 12, D(2000, 6, 1)), (3, "P", 13, D(2000, 6, 1)), (4, "Q", 1, None), (5, None, 9, None)],
        "prd_id long, prd_key string, prd_cost int, prd_start_dt date")
    sales = spark.createDataFrame(
        [("P", D(2000, 5, 31), 50, 2), ("P", D(2000, 5, 31), 50, 2), ("P", D(2000, 6, 1), 50, 1), ("P", D(2000, 4, 30), 7, 1),
         ("P", D(2000, 6, 2), None, 1), ("P", None, 99, 9), ("Q", D(1990, 1, 1), 0, 3), (None, D(2000, 6, 1), 5, 1)],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    assert rows(PR.product_gross_margin(sales, products)) == [
        ("P", 150, 53, 97, 97 / 150, 2), ("Q", 0, 3, -3, None, 0), (None, 0, 0, 0, None, 1)]


def test_cohorts_follow_customers_from_their_first_month(spark):
    fact = spark.createDataFrame(
        [(1, D(2000, 1, 31), 5), (1, D(2000, 1, 31), 5), (1, D(2000, 3, 1), None), (2, D(2000, 1, 1), 1), (3, D(2001, 1, 1), 4),
         (None, D(2000, 1, 1), 9), (3, None, 9)], "customer_key long, order_date date, sales_amount int")
    assert rows(CU.customer_cohort_retention(fact)) == [
        (D(2000, 1, 1), 0, 2, 2, 1.0, 11), (D(2000, 1, 1), 2, 2, 1, 0.5, None), (D(2001, 1, 1), 0, 1, 1, 1.0, 4)]


def test_changes_count_repeated_rows_and_null(spark):
    now = spark.createDataFrame([("A", 1), ("A", 1), ("B", None), (None, None)], "x string, y int")
    after = spark.createDataFrame([("A", 1), ("C", 1), (None, None), (None, None)], "x string, y int")
    assert rows(Q.table_changes(now, after)) == [(4, 4, 2, 2, 2)]
    assert rows(Q.table_changes(now, after.limit(0))) == [(4, 0, 0, 0, 4)]
    assert rows(Q.table_changes(now.limit(0), after.limit(0))) == [(0, 0, 0, 0, 0)]


def test_a_stopped_refresh_goes_on_at_its_first_unfinished_layer(spark, data_dir, scratch):
    warehouse = Warehouse(spark, os.path.join(scratch, "resumed"))
    with pytest.raises(WarehouseLoadError):
        loads.resume_refresh(spark, warehouse, D(2002, 1, 1))
    landing = read_parquet_table(spark, os.path.join(data_dir, "sf0.001"), "landing_lines")
    whole = rows(loads.warehouse_refresh(spark, landing, warehouse, D(2002, 1, 1)))
    loads.bronze_load(spark, landing, warehouse)
    bronze = warehouse.published("bronze")
    for rebuilt in (True, False):
        resumed = rows(loads.resume_refresh(spark, warehouse, D(2002, 1, 1)))
        assert [r[:3] for r in resumed] == whole
        assert {r[0] for r in resumed if r[3]} == ({"silver", "gold"} if rebuilt else set())
    assert warehouse.published("bronze") == bronze
