"""Edge rows for the star schema, reports, trends and segments."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemart.compare import multiset_diff
from tidemart.functions.numbers import percent_label
from tidemart.operators import customers as CU
from tidemart.operators import products as PR
from tidemart.operators import quality as Q
from tidemart.operators import reports as R
from tidemart.operators import trends as T
from tidemart.operators.keys import surrogate_keys
from tidemart.operators.joins import lookup_join
from tidemart.operators.star import FACT_COLUMNS

D = dt.date
AS_OF = D(2002, 1, 1)
FACT = ("order_number string, product_key bigint, customer_key bigint, order_date date, ship_date date, "
        "due_date date, sales_amount int, quantity int, price int")
DIM_C = ("customer_key bigint, customer_id bigint, customer_number string, first_name string, last_name string, "
         "country string, marital_status string, gender string, birthdate date, created_date date")
DIM_P = ("product_key bigint, product_id bigint, product_number string, product_name string, category_id string, "
         "category string, subcategory string, maintenance string, cost int, product_line string, start_date date")


def fact(spark, rows):
    return spark.createDataFrame([r + (None,) * (9 - len(r)) for r in rows], FACT)


def test_running_average_of_yearly_means(spark):
    f = fact(spark, [("a", 1, 1, D(2000, 5, 1), None, None, 1, 1, 1), ("b", 1, 1, D(2000, 6, 1), None, None, 2, 1, 2),
                     ("c", 1, 1, D(2001, 1, 1), None, None, 4, 1, 4), ("d", 1, 1, None, None, None, 9, 1, 9)])
    got = [(r.order_date, r.average_price, r.running_total_sales, r.running_average_price)
           for r in T.running_average_price(f).collect()]
    assert got == [(D(2000, 1, 1), 1, 3, 1), (D(2001, 1, 1), 4, 7, 2)]


def test_running_totals_end_at_the_dated_total(spark):
    f = fact(spark, [("a", 1, 1, D(2000, 12, 1), None, None, 5, 1, 5), ("b", 1, 1, D(2001, 1, 9), None, None, 7, 1, 7),
                     ("c", 1, 1, D(2001, 3, 1), None, None, None, 1, 7)])
    assert [r.running_total_sales for r in T.running_sales(f).collect()] == [5, 12, 12]
    assert [r.running_total_sales for r in T.running_sales_by_year(f).collect()] == [5, 7, 7]
    labels = [r.order_date for r in T.sales_by_month_label(f).collect()]
    assert labels == ["2000-Dec", "2001-Jan", "2001-Mar"]


def test_product_average_and_year_over_year(spark):
    products = spark.createDataFrame([(1, 1, "X1", "Bike", None, None, None, None, 5, "Road", D(1990, 1, 1))], DIM_P)
    f = fact(spark, [("a", 1, None, D(1998, 3, 1), None, None, 10, 1, 10),
                     ("b", 1, None, D(2000, 3, 1), None, None, 11, 1, 11),
                     ("c", None, None, D(2000, 3, 1), None, None, 4, 1, 4)])
    got = [tuple(r) for r in PR.product_year_over_year(f, products).collect()]
    assert got == [
        (2000, None, 4, 4, 0, "Average", None, None, "No Change"),
        (1998, "Bike", 10, 10, 0, "Average", None, None, "No Change"),
        (2000, "Bike", 11, 10, 1, "Above Average", 10, 1, "Increasing"),
    ]


def test_cost_bands(spark):
    rows = [(i + 1, i + 1, f"P{i}", "n", None, None, None, None, c, "Road", D(1990, 1, 1))
            for i, c in enumerate([99, 100, 500, 501, 1000, 1001, None, -5])]
    got = [r.cost_range for r in PR.product_cost_bands(spark.createDataFrame(rows, DIM_P)).orderBy("product_key").collect()]
    assert got == ["Below 100", "100-500", "100-500", "500-1000", "500-1000", "Above 1000", "Above 1000", "Below 100"]


def test_customer_segments(spark):
    df = spark.createDataFrame([(12, 5000), (12, 5001), (11, 9999), (12, None), (None, 9999)], "l int, s bigint")
    got = [r[0] for r in df.select(R.customer_segment(F.col("l"), F.col("s"))).collect()]
    assert got == ["Regular Customer", "VIP Customer", "New Customer", "New Customer", "New Customer"]


def test_customer_report_measures(spark):
    customers = spark.createDataFrame([(1, 11000, "CU1", "Ann", None, "DE", "Single", "Female", D(1982, 12, 31),
                                        D(1990, 1, 1))], DIM_C)
    f = fact(spark, [("SO1", 7, 1, D(2001, 1, 31), None, None, 10, 1, 10),
                     ("SO2", 7, 1, D(2001, 2, 1), None, None, 11, 2, 5),
                     ("SO3", 8, None, D(2001, 2, 1), None, None, 3, 1, 3),
                     ("SO4", 8, 1, None, None, None, 100, 1, 100)])
    rows = {r.customer_key: r for r in R.report_customers(f, customers, AS_OF).collect()}
    r = rows[1]
    assert (r.customer_age, r.age_group, r.lifespan, r.recency, r.average_order_value, r.average_monthly_spend) == (
        20, "20 - 29", 1, 11, 10, 21)
    assert (r.customer_name, r.total_orders, r.total_sales, r.total_products, r.customer_type) == (
        "Ann ", 2, 21, 1, "New Customer")
    orphan = rows[None]
    assert (orphan.customer_name, orphan.age_group, orphan.average_monthly_spend) == (" ", "50 and above", 3)


def test_product_report_measures(spark):
    products = spark.createDataFrame(
        [(k, k, f"P{k}", "n", "C", "cat", "sub", "Yes", 5, "Road", D(1990, 1, 1)) for k in (1, 2, 3, 4, 5)], DIM_P)
    f = fact(spark, [("a", 1, 1, D(2001, 1, 1), None, None, 10, 1, 10), ("b", 1, 2, D(2001, 1, 2), None, None, 10, 4, 2),
                     ("c", 1, 2, D(2001, 1, 3), None, None, 5, 0, None)]
             + [("d", 2, 1, D(2001, 1, 1), None, None, 10000, 1, 1), ("e", 3, 1, D(2001, 1, 1), None, None, 10001, 1, 1),
                ("f", 4, 1, D(2001, 1, 1), None, None, 50000, 1, 1), ("g", 5, 1, D(2001, 1, 1), None, None, 50001, 1, 1)])
    rows = {r.product_key: r for r in R.report_products(f, products, AS_OF).collect()}
    assert rows[1].average_selling_price == 6.3
    assert (rows[1].total_orders, rows[1].total_customers, rows[1].total_quantity) == (3, 2, 5)
    assert [rows[k].product_segment for k in (2, 3, 4, 5)] == [
        "Low Performer", "Mid-Range", "Mid-Range", "High Performer"]


def order_lines(spark, n=600):
    """Lines of orders that mix products and customers, some unknown."""
    return fact(spark, [(f"SO{i % 150}", i % 7 or None, i % 11 or None, D(2001, 1 + i % 12, 1), None, None, i, 1, i)
                        for i in range(n)])


def test_reports_hold_each_line_once(spark, monkeypatch):
    monkeypatch.setattr(R, "TASK_LINES", 20)
    f = order_lines(spark)
    assert R.dated_lines_by_order(f).select(F.spark_partition_id()).distinct().count() > 20
    customers, products = spark.createDataFrame([], DIM_C), spark.createDataFrame([], DIM_P)
    for report, key, other, total in (
            (R.report_customers(f, customers, AS_OF), "customer_key", "product_key", "total_products"),
            (R.report_products(f, products, AS_OF), "product_key", "customer_key", "total_customers")):
        assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
        expected = f.groupBy(key).agg(F.count_distinct("order_number"), F.count_distinct(other), F.sum("sales_amount"))
        assert ({tuple(r) for r in report.select(key, "total_orders", total, "total_sales").collect()}
                == {tuple(r) for r in expected.collect()})


@pytest.mark.parametrize("key_lines", [5, 60, 100_000])
def test_keys_with_many_lines_count_like_others(spark, monkeypatch, key_lines):
    monkeypatch.setattr(R, "KEY_LINES", key_lines)
    f = order_lines(spark).unionByName(fact(spark, [(None, 1, 1, D(2001, 1, 1), None, None, 5, 0, 5)] * 3))
    for key, other in (("customer_key", "product_key"), ("product_key", "customer_key")):
        totals = R.key_totals(f, key, other, "others").select(key, "total_orders", "others", "total_sales", "priced")
        priced = F.count(F.when(F.col("quantity") != 0, 1))
        expected = f.groupBy(key).agg(F.count_distinct("order_number"), F.count_distinct(other), F.sum("sales_amount"), priced)
        assert multiset_diff(totals.collect(), expected.collect()) == ([], [])


def test_a_report_moves_its_lines_once(spark):
    f = order_lines(spark)
    for key, other in (("customer_key", "product_key"), ("product_key", "customer_key")):
        plan = R.key_totals(f, key, other, "others")._jdf.queryExecution().executedPlan().toString()
        below_totals = plan[plan.rindex("HashAggregate"):]
        assert below_totals.count("Exchange") == 1 and "REPARTITION_BY_NUM" in below_totals


def test_both_reports_from_one_pass_over_the_fact(spark):
    f = order_lines(spark)
    customers, products = spark.createDataFrame([], DIM_C), spark.createDataFrame([], DIM_P)
    per_customer, per_product = R.customer_and_product_totals(f)
    for shared, alone in (
            (R.report_customers(f, customers, AS_OF, totals=per_customer), R.report_customers(f, customers, AS_OF)),
            (R.report_products(f, products, AS_OF, totals=per_product), R.report_products(f, products, AS_OF))):
        assert "Window" not in shared._jdf.queryExecution().executedPlan().toString()
        assert shared.dtypes == alone.dtypes
        assert multiset_diff(shared.collect(), alone.collect()) == ([], [])


def test_percent_labels(spark):
    df = spark.createDataFrame([(12.5,), (100.0,), (3.0749,), (3.075,), (None,), (0.0,), (-1.005,)], "s double")
    got = [r[0] for r in df.select(percent_label(F.col("s"))).collect()]
    assert got == ["12.5%", "100%", "3.07%", "3.08%", "%", "0%", "-1.01%"]


def test_category_share_sums_to_100(spark):
    products = spark.createDataFrame(
        [(k, k, f"P{k}", "n", "C", c, "sub", "Yes", 5, "Road", D(1990, 1, 1)) for k, c in ((1, "A"), (2, "B"))], DIM_P)
    f = fact(spark, [("a", 1, 1, None, None, None, 30, 1, 30), ("b", 2, 1, D(2001, 1, 1), None, None, 60, 1, 60),
                     ("c", None, 1, D(2001, 1, 1), None, None, 10, 1, 10)])
    got = [(r.category, r.percentage_of_total) for r in PR.category_share(f, products).collect()]
    assert got == [("B", "60%"), ("A", "30%"), (None, "10%")]


def test_customer_spending_counts_undated_lines(spark):
    f = fact(spark, [("a", 1, 1, None, None, None, 30, 1, 30), ("b", 2, 1, D(2001, 1, 1), None, None, 60, 1, 60),
                     ("c", 2, 1, D(2002, 1, 1), None, None, 6000, 1, 60), ("d", 2, None, None, None, None, 1, 1, 1)])
    rows = {r.customer_key: r for r in CU.customer_segments(f).collect()}
    assert (rows[1].total_spending, rows[1].lifespan, rows[1].customer_segment) == (6090, 12, "VIP Customer")
    assert rows[None].lifespan is None and rows[None].customer_segment == "New Customer"
    counts = {r.customer_segment: r.total_customers for r in CU.customer_segment_counts(f).collect()}
    assert counts == {"VIP Customer": 1, "New Customer": 0}


def test_surrogate_keys_are_gap_free_and_ordered(spark):
    rows = [(i % 7 if i % 5 else None, f"n{i % 3}") for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string")
    keyed = surrogate_keys(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], "k", 16).collect()
    assert sorted(r.k for r in keyed) == list(range(1, 201))
    by_key = [(r.a, r.b) for r in sorted(keyed, key=lambda r: r.k)]
    expected = sorted(rows, key=lambda t: (t[0] is not None, t[0] if t[0] is not None else 0, t[1]))
    assert by_key == expected
    empty = surrogate_keys(df.where("a > 100"), [F.col("a")], "k").collect()
    assert empty == []


def test_lookup_join_on_either_side_of_the_bound(spark):
    left = spark.createDataFrame([(i % 3 if i % 10 else None, i) for i in range(300)] + [(7, 999)], "k int, v int")
    right = spark.createDataFrame([(0, "x"), (1, "y"), (1, "y2"), (5, "z")], "rk int, w string")
    expected = sorted([(r.k, r.v, w) for r in left.collect() for w in {0: ["x"], 1: ["y", "y2"]}.get(r.k, [None])], key=str)
    for bound, node in ((0, "SortMergeJoin"), (1000, "BroadcastHashJoin")):
        joined = lookup_join(left, right, "k", "rk", broadcast_bytes=bound)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert node in plan and plan.count("Scan") == 2
        assert sorted(map(tuple, joined.collect()), key=str) == expected
        anti = lookup_join(left, right, "k", "rk", how="left_anti", broadcast_bytes=bound)
        assert {r.k for r in anti.collect()} == {None, 2, 7}
        semi = lookup_join(left, right, "k", "rk", how="left_semi", broadcast_bytes=bound)
        assert {r.k for r in semi.collect()} == {0, 1}


def test_monthly_category_and_country_sales(spark):
    f = spark.createDataFrame([
        ("o1", 1, 1, D(2000, 1, 5), 10, 1), ("o1", 1, 1, D(2000, 1, 5), 10, 1), ("o1", 2, 2, D(2000, 1, 9), 7, None),
        ("o2", None, 3, D(2000, 2, 1), None, 4), ("o3", 3, None, D(2000, 2, 1), 5, 2), ("o4", 1, 1, None, 99, 9)],
        "order_number string, product_key int, customer_key int, order_date date, sales_amount int, quantity int")
    products = spark.createDataFrame([(1, "Bikes"), (2, "Bikes"), (3, None)], "product_key int, category string")
    customers = spark.createDataFrame([(1, "Germany"), (2, "n/a"), (3, None)], "customer_key int, country string")
    assert [tuple(r) for r in PR.monthly_category_sales(f, products).collect()] == [
        (D(2000, 1, 1), "Bikes", 27, 2), (D(2000, 2, 1), None, 5, 6)]
    assert {tuple(r) for r in CU.customer_country_sales(f, customers).collect()} == {
        ("Germany", 20, 1, 1), ("n/a", 7, 1, 1), (None, 5, 1, 2)}


def test_country_sales_hold_each_order_once(spark, monkeypatch):
    monkeypatch.setattr(R, "TASK_LINES", 20)
    f = order_lines(spark)
    customers = spark.createDataFrame([(k, "Germany" if k % 3 else None) for k in range(1, 9)],
                                      "customer_key bigint, country string")
    sales = CU.customer_country_sales(f, customers)
    assert "Expand" not in sales._jdf.queryExecution().executedPlan().toString()
    expected = f.join(customers, "customer_key", "left").groupBy("country").agg(
        F.sum("sales_amount"), F.count_distinct("customer_key"), F.count_distinct("order_number"))
    assert {tuple(r) for r in sales.collect()} == {tuple(r) for r in expected.collect()}


def test_orphan_checks_keep_null_keys(spark):
    dim = spark.createDataFrame([(1,)], "customer_key bigint")
    f = fact(spark, [("a", 1, 1), ("b", 1, None), ("c", 1, 3), ("c", 1, 3)]).select(*FACT_COLUMNS)
    assert sorted((r.order_number for r in Q.check_orphans(f, dim, "customer_key").collect())) == ["b", "c", "c"]


def test_surrogate_keys_survive_merged_ranges(spark):
    rows = [((i * 37) % 101, f"s{(i * 11) % 13}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        keyed = surrogate_keys(df, [F.col("a").asc(), F.col("b").asc()], "k").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert sorted(r.k for r in keyed) == list(range(1, 501))
    assert [(r.a, r.b) for r in sorted(keyed, key=lambda r: r.k)] == sorted(rows)
