"""Quality checks, previews and monthly views against results worked out by hand.

Each table has a faulty row, a clean one and a repeated one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemart.operators import products as PR
from tidemart.operators import quality as Q
from tidemart.operators import reports as R
from tidemart.operators import trends as T
from tidemart.operators.silver import silver_categories
from tidemart.operators.star import current_versions

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_primary_key_reports_repeats_and_missing_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    assert rows(Q.check_primary_key(df, "id")) == [(2, 2), (None, 1)]


def test_row_checks_return_each_faulty_row(spark):
    df = spark.createDataFrame([
        ("a", 1, D(2000, 1, 1), D(2000, 1, 1)), (" b", -1, D(2000, 1, 2), D(2000, 1, 1)), (" b", -1, D(2000, 1, 2), D(2000, 1, 1)),
        ("c\t", 0, D(2000, 1, 1), None), (None, None, None, D(1999, 1, 1))], "name string, cost int, start date, stop date")

    def names(found):
        return [r[0] for r in rows(found.select("name"))]

    assert names(Q.check_not_null(df, ["name", "stop"])) == ["c\t", None]
    assert names(Q.check_whitespace(df, "name")) == [" b", " b"]
    assert names(Q.check_non_negative(df, "cost")) == [" b", " b", None]
    assert names(Q.check_date_order(df, "start", "stop")) == [" b", " b"]
    assert names(Q.check_date_range(df, "start", "2000-01-02", "2000-01-31")) == ["a", "c\t"]
    assert names(Q.check_date_range(df, "start", "1999-01-01", "2000-01-01")) == [" b", " b"]


def test_integer_dates_are_reported_by_column(spark):
    df = spark.createDataFrame([("a", 20000229, 0), ("b", 20010229, None), ("b", 20010229, None), ("c", 5489, 20001231)],
                               "id string, ordered int, due int")
    assert rows(Q.check_int_dates(df, ["ordered", "due"], ["id"])) == [
        ("a", "due", 0), ("b", "ordered", 20010229), ("b", "ordered", 20010229), ("c", "ordered", 5489)]


def test_distinct_values_count_null_once(spark):
    df = spark.createDataFrame([("M",), ("M",), ("m",), (None,), (None,)], "code string")
    assert rows(Q.distinct_values(df, ["code"])) == [("M",), ("m",), (None,)]


def test_customer_joins_fan_out_and_reconcile_genders(spark):
    customers = spark.createDataFrame(
        [(1, "K1", "A", "B", "Single", "Female", None), (2, "K2", "C", "D", "Single", "n/a", None), (3, "K3", "E", "F", "n/a", "n/a", None)],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, "
        "cst_create_date date")
    demographics = spark.createDataFrame([("K1", None, "Male"), ("K2", None, "Male"), ("K2", None, "Female")], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("K1", "France")], "cid string, cntry string")
    assert rows(Q.check_customer_join_fanout(customers, demographics, locations)) == [(2, 2)]
    assert rows(Q.gender_reconciliation(customers, demographics, locations)) == [
        ("Female", "Male", "Female"), ("n/a", "Female", "Female"), ("n/a", "Male", "Male"), ("n/a", None, "n/a")]


def test_products_with_sales_and_without_category(spark):
    products = spark.createDataFrame([(1, "AA_BB", "P1", "Bike"), (2, "AA_BB", "P1", "Bike"), (3, "EL_XX", "P2", "Lamp"), (4, None, None, "Bell")],
                                     "prd_id long, cat_id string, prd_key string, prd_nm string")
    sales = spark.createDataFrame([("P1",), ("P1",), ("P9",), (None,)], "sls_prd_key string")
    categories = spark.createDataFrame([("AA_BB", "Bikes", "Road ", "Yes"), (None, "Other", None, "No")],
                                       "id string, cat string, subcat string, maintenance string")
    assert rows(Q.products_with_sales(products, sales)) == [(1, "AA_BB", "P1", "Bike"), (2, "AA_BB", "P1", "Bike")]
    assert rows(Q.products_missing_category(products, categories)) == [(3, "EL_XX", "P2"), (4, None, None)]
    assert rows(silver_categories(categories)) == [("AA_BB", "Bikes", "Road ", "Yes"), (None, "Other", None, "No")]


def test_preview_lookup_and_current_versions(spark):
    df = spark.createDataFrame([(3, None), (1, D(2000, 1, 1)), (2, None), (2, None)], "id long, prd_end_dt date")
    assert [tuple(r) for r in Q.preview(df, [F.col("id")], n=3).select("rank", "id").collect()] == [(1, 1), (2, 2), (3, 2)]
    assert rows(Q.lookup_rows(df, "id", 2)) == [(2, None), (2, None)]
    assert rows(current_versions(df).select("id")) == [(2,), (2,), (3,)]


def test_monthly_views_count_each_customer_once(spark):
    fact = spark.createDataFrame(
        [(7, D(2000, 1, 5), 10, 1), (7, D(2000, 1, 5), 10, 1), (8, D(2000, 1, 31), 5, 2), (7, D(2001, 1, 1), 1, 1), (9, None, 99, 9)],
        "customer_key long, order_date date, sales_amount int, quantity int")
    assert [tuple(r) for r in T.sales_by_year_month(fact).collect()] == [(2000, 1, 25, 2, 4), (2001, 1, 1, 1, 1)]
    assert [tuple(r) for r in T.sales_by_month(fact).collect()] == [(D(2000, 1, 1), 25, 2, 4), (D(2001, 1, 1), 1, 1, 1)]
    assert [tuple(r) for r in T.sales_by_month_label(fact).collect()] == [("2000-Jan", 25, 2, 4), ("2001-Jan", 1, 1, 1)]


def test_cost_bands_are_counted(spark):
    products = spark.createDataFrame([(1, "a", 99), (2, "b", 100), (3, "b", 500), (4, "c", 500), (5, "d", None)],
                                     "product_key long, product_name string, cost int")
    assert [r.total_products for r in PR.cost_band_counts(products).collect()] == [3, 1, 1]


def test_dated_lines_meet_their_customers_and_products(spark):
    fact = spark.createDataFrame(
        [("S1", 1, 1, D(2000, 1, 1), 5, 1), ("S1", 1, 1, D(2000, 1, 1), 5, 1), ("S2", None, 9, D(2000, 1, 2), 7, 2), ("S3", 1, 1, None, 9, 9)],
        "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int")
    customers = spark.createDataFrame([(1, "CU1", "Ann", "Lee", D(1980, 6, 1))],
                                      "customer_key long, customer_number string, first_name string, last_name string, birthdate date")
    products = spark.createDataFrame([(1, "Bike", "Bikes", "Road", 3)],
                                     "product_key long, product_name string, category string, subcategory string, cost int")
    with_customers = R.sales_with_customers(fact, customers, D(2002, 1, 1)).select("order_number", "customer_number", "customer_name")
    assert rows(with_customers)[:2] == [("S1", "CU1", "Ann Lee")] * 2 and rows(with_customers)[2][:2] == ("S2", None)
    assert rows(R.sales_with_products(fact, products).select("order_number", "product_name", "cost")) == [
        ("S1", "Bike", 3), ("S1", "Bike", 3), ("S2", None, None)]


def test_failures_of_a_table_are_counted_in_one_scan(spark):
    rows = [(1, " a", 5), (1, "b", None), (2, None, -1), (None, "c ", 3), (3, "d", 0)]
    df = spark.createDataFrame(rows, "id int, name string, cost int")
    checks = {"names": [Q.untrimmed("name")], "costs": [Q.missing_or_negative("cost")],
              "both": [Q.untrimmed("name"), Q.any_null(["name", "cost"])]}
    for keys, expected in ((None, {}), ({"ids": "id"}, {"ids": 2})):
        counted = Q.count_failures(df, checks, keys)
        assert dict(counted.collect()) == {"names": 2, "costs": 2, "both": 4, **expected}
        assert counted._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
        assert set(dict(Q.count_failures(df.limit(0), checks, keys).collect()).values()) == {0}


def test_orphans_are_counted_for_all_dimensions_at_once(spark):
    fact = spark.createDataFrame([(1, 1), (1, None), (7, 2), (7, 1), (None, None)], "a bigint, b bigint")
    dims = {"no_a": (spark.createDataFrame([(1,), (2,)], "a bigint"), "a"),
            "no_b": (spark.createDataFrame([(1,), (2,)], "b bigint"), "b")}
    assert dict(Q.count_orphans(fact, dims).collect()) == {"no_a": 3, "no_b": 2}
    assert dict(Q.count_orphans(fact.limit(0), dims).collect()) == {"no_a": 0, "no_b": 0}
