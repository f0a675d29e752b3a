"""Edge rows for the cleansing rules of the silver layer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemart.functions import cleanse as C
from tidemart.functions.codes import CRM_GENDER, ERP_GENDER
from tidemart.functions.dates import date_from_yyyymmdd
from tidemart.operators import silver as S
from tidemart.schemas import CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS, ERP_CUST_AZ12

D = dt.date
AS_OF = D(2002, 1, 1)


def test_sales_and_price_repairs_read_the_raw_line(spark):
    # (sales, quantity, price) -> (sales out, price out)
    cases = [
        ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((-20, 2, 10), (20, 10)),
        ((21, 2, 10), (20, 10)), ((20, 2, -10), (20, 10)), ((20, 2, None), (20, 10)),
        ((21, 2, None), (21, 10)), ((20, 2, 0), (0, 10)), ((None, 2, -10), (20, None)),
        ((-20, 2, -10), (20, -10)), ((20, 0, None), (20, None)),
        ((None, None, None), (None, None)), ((-7, 2, None), (None, -3)),
    ]
    rows = [("SO1", "P", 1, 20010101, 20010101, 20010101, s, q, p) for (s, q, p), _ in cases]
    out = S.silver_sales(spark.createDataFrame(rows, CRM_SALES_DETAILS)).collect()
    assert [(r.sls_sales, r.sls_price) for r in out] == [e for _, e in cases]


def test_integer_dates(spark):
    values = [20010228, 0, 32154, 2001011, 20010231, None, -20010228, 20000229, 19000229, 99991231]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(date_from_yyyymmdd("v")).collect()]
    assert got == [D(2001, 2, 28), None, None, None, None, None, None, D(2000, 2, 29), None, D(9999, 12, 31)]


def test_newest_customer_record_wins(spark):
    rows = [
        (1, "CU1", "a", "x", "M", "F", D(2001, 1, 1)),
        (1, "CU1", "b", "x", "M", "F", D(2001, 1, 3)),
        (1, "CU1", "c", "x", "M", "F", None),
        (2, "CU2", "d", "y", "s ", " m", None),
        (None, "CU3", "e", "z", "M", "F", D(2001, 1, 5)),
        (3, "CU3", " f", None, "x", "Female", D(2001, 1, 5)),
        (3, "CU3", " a ", None, "x", "Female", D(2001, 1, 5)),
    ]
    out = sorted(S.silver_customers(spark.createDataFrame(rows, CRM_CUST_INFO)).collect())
    assert [(r.cst_id, r.cst_firstname, r.cst_create_date) for r in out] == [
        (1, "b", D(2001, 1, 3)), (2, "d", None), (3, "a", D(2001, 1, 5))]
    assert (out[1].cst_marital_status, out[1].cst_gndr) == ("Single", "Male")
    assert (out[2].cst_marital_status, out[2].cst_gndr) == ("n/a", "n/a")


def test_customer_version_ranks_match_the_kept_row(spark):
    rows = [(1, "CU1", "a", "x", "M", "F", D(2001, 1, 1)), (1, "CU1", "b", "x", "M", "F", D(2001, 1, 3)),
            (1, "CU1", "c", "x", "M", "F", None), (None, "CU9", "n", "n", "M", "F", None)]
    ranks = S.customer_version_ranks(spark.createDataFrame(rows, CRM_CUST_INFO)).collect()
    assert sorted((r.cst_firstname, r.version_rank) for r in ranks) == [("a", 2), ("b", 1), ("c", 3)]


def test_gender_codes(spark):
    df = spark.createDataFrame([(" f",), ("Female",), (None,), ("m ",), (" ",)], "g string")
    crm = [r[0] for r in df.select(C.decode("g", CRM_GENDER)).collect()]
    erp = [r[0] for r in df.select(C.decode("g", ERP_GENDER)).collect()]
    assert crm == ["Female", "n/a", "n/a", "Male", "n/a"]
    assert erp == ["Female", "Female", "n/a", "Male", "n/a"]


def test_countries(spark):
    df = spark.createDataFrame([("de",), (" USA",), (" ",), (None,), ("France ",), ("",), (" usa",), ("Österreich",)],
                               "c string")
    got = [r[0] for r in df.select(C.normalize_country("c")).collect()]
    assert got == ["Germany", "United States", "n/a", "n/a", "France", "n/a", "United States", "Österreich"]


def test_keys(spark):
    df = spark.createDataFrame([("AB-CD-XY-1770", "NASAW01", "AW-0-1"), ("AB", "nasAW01", None),
                                (None, "AW01", "-")], "k string, e string, l string")
    got = df.select(C.category_id("k"), C.product_number("k"), C.strip_prefix("e", "NAS"),
                    C.remove_all("l", "-")).collect()
    assert [tuple(r) for r in got] == [("AB_CD", "XY-1770", "AW01", "AW01"), ("AB", "", "AW01", None),
                                       (None, None, "AW01", "")]


def test_demographics_keep_rows_born_by_the_reporting_date(spark):
    rows = [("NASCU1", AS_OF, " female "), ("CU2", D(2002, 1, 2), "F"), ("CU3", None, "M")]
    out = S.silver_demographics(spark.createDataFrame(rows, ERP_CUST_AZ12), AS_OF).collect()
    assert [tuple(r) for r in out] == [("CU1", AS_OF, "Female")]


def test_prefer_master_gender(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")],
                               "m string, f string")
    assert [r[0] for r in df.select(C.prefer("m", "f")).collect()] == ["Male", "Female", "n/a", "Male"]


def test_product_end_dates_come_from_the_next_version(spark):
    ts = dt.datetime
    rows = [
        (1, "AB-CD-X1", "n", None, "r", ts(1999, 7, 1), ts(1990, 1, 1)),
        (2, "AB-CD-X1", "n", 5, "M ", ts(2000, 3, 1), None),
        (3, "EF-GH-X2", "m", -5, None, ts(2000, 1, 1), None),
        (4, "EF-GH-X2", "m", 7, "x", ts(2000, 1, 1), None),
        (5, None, "z", 1, "T", None, None),
    ]
    out = {r.prd_id: r for r in S.silver_products(spark.createDataFrame(rows, CRM_PRD_INFO)).collect()}
    assert out[1].prd_end_dt == D(2000, 2, 29) and out[2].prd_end_dt is None
    assert out[3].prd_end_dt == D(1999, 12, 31) and out[4].prd_end_dt is None
    assert (out[1].prd_cost, out[1].prd_line, out[1].cat_id, out[1].prd_key) == (0, "Road", "AB_CD", "X1")
    assert (out[3].prd_cost, out[3].prd_line) == (-5, "n/a")
    assert out[5].prd_start_dt is None and out[5].cat_id is None


def test_silver_keeps_every_sales_row_and_takes_no_shuffle(spark):
    rows = [("SO1", "P", 1, 20010101, 0, 5489, 10, 1, 10)] * 3
    df = S.silver_sales(spark.createDataFrame(rows, CRM_SALES_DETAILS))
    assert df.count() == 3
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_future_dates_drop_or_blank(spark):
    rows = [("CU1", AS_OF, "F"), ("CU2", D(2002, 1, 2), "M"), ("CU3", None, "M")]
    df = spark.createDataFrame(rows, ERP_CUST_AZ12)
    assert [r.cid for r in S.screen_future_dates(df, "bdate", AS_OF).collect()] == ["CU1"]
    kept = [(r.cid, r.bdate) for r in S.screen_future_dates(df, "bdate", AS_OF, "null").collect()]
    assert kept == [("CU1", AS_OF), ("CU2", None), ("CU3", None)]
    assert S.silver_demographics(df, AS_OF, "null").count() == 3


def test_audit_stamp_is_one_value(spark):
    stamped = S.audit_stamp(spark.range(4), dt.datetime(2002, 1, 1, 12, 30))
    assert stamped.schema["dwh_create_date"].dataType.simpleString() == "timestamp_ntz"
    assert {r.dwh_create_date for r in stamped.collect()} == {dt.datetime(2002, 1, 1, 12, 30)}


@pytest.mark.parametrize("block_rows", [1, 2, 3, 1000])
def test_ranks_and_successors_within_keys(spark, monkeypatch, block_rows):
    from tidemart.operators import keys
    from tidemart.operators.keys import next_in_key, rank_versions

    monkeypatch.setattr(keys, "BLOCK_ROWS", block_rows)

    rows = [(1, 5, "a"), (1, 3, "b"), (None, 2, "c"), (None, 1, "d"), (None, None, "e"), (9, None, "f"), (1, 4, "g")]
    df = spark.createDataFrame(rows, "k int, d int, i string").repartition(3)
    order = [F.col("d").asc_nulls_first()]
    assert {r.i: r.rk for r in rank_versions(df, ["k"], order, "rk").collect()} == {
        "b": 1, "g": 2, "a": 3, "e": 1, "d": 2, "c": 3, "f": 1}
    assert {r.i: r.nx for r in next_in_key(df, "k", order, "d", "nx").collect()} == {
        "b": 4, "g": 5, "a": None, "e": 1, "d": 2, "c": None, "f": None}
