"""Delivered CSV parsing, reading CSV files from storage, and the load jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemart.compare import multiset_diff
from tidemart.operators import quality as Q
from tidemart.operators import silver as S
from tidemart.plans import jobs, loads
from tidemart.plans.warehouse import Warehouse, WarehouseLoadError
from tidemart.schemas import CRM_CUST_INFO, CRM_PRD_INFO, ERP_CUST_AZ12, ERP_LOC_A101, ERP_PX_CAT_G1V2
from tidemart.sources import landing as L
from tidemart.sources.tables import read_parquet_table

D = dt.date
HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"


def landing(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_line_rules(spark):
    lines = ["﻿" + HEADER,
             "1,CU1, Ann ,,m,F,2001-02-28\r",       # good; trailing CR removed, empty field is NULL
             "2,CU2,\"Bo, Jr\",X,S,M,2001-01-01",   # quoted comma: eight fields
             "",                                    # blank line: one field
             "3;CU3;C;D;S;M;2001-01-01",            # wrong separator
             "4,CU4,E,F,S,M,2001-02-30",            # no such day
             "99999999999999999999,CU5,G,H,S,M,",   # id out of range
             "+6,CU6,I,J,S,M,",                     # sign other than minus
             "-7,CU7,K,L,S,M,2001-1-01"]            # date not yyyy-MM-dd
    df = landing(spark, {"source_crm/cust_info_20020101_1.csv": lines,
                         "source_crm/mystery_20020101_1.csv": ["h", "x"]})
    rejected = {(r.feed, r.line_no): r.reason for r in L.rejected_lines(df).collect()}
    assert rejected == {("cust_info", 3): "field_count", ("cust_info", 4): "field_count",
                        ("cust_info", 5): "field_count", ("cust_info", 6): "conversion",
                        ("cust_info", 7): "conversion", ("cust_info", 8): "conversion",
                        ("cust_info", 9): "conversion", ("mystery", 2): "unknown_feed"}
    good = L.ingest_feed(df, "cust_info").collect()
    assert [(r.line_no, r.cst_id, r.cst_firstname, r.cst_lastname, r.cst_gndr, r.cst_create_date) for r in good] == [
        (2, 1, " Ann ", None, "F", D(2001, 2, 28))]
    status = {r.file_name: (r.feed, r.data_lines, r.bad_lines, r.loaded_rows, r.status)
              for r in L.file_status(df).collect()}
    assert status["source_crm/cust_info_20020101_1.csv"] == ("cust_info", 8, 7, 1, "loaded")
    assert status["source_crm/mystery_20020101_1.csv"] == ("mystery", 1, 1, 0, "loaded")


def test_file_with_more_than_ten_bad_lines_loads_nothing(spark):
    bad = [HEADER] + ["1,CU1,A,B,S,M,2001-01-01"] + ["x"] * 11
    ok = [HEADER] + ["2,CU2,A,B,S,M,2001-01-01"] + ["x"] * 10
    df = landing(spark, {"source_crm/cust_info_20020101_1.csv": bad, "source_crm/cust_info_20020102_2.csv": ok,
                         "source_crm/cust_info_20020103_3.csv": [HEADER]})
    assert [r.cst_id for r in L.ingest_feed(df, "cust_info").collect()] == [2]
    status = {r.file_name[-5:]: (r.data_lines, r.bad_lines, r.loaded_rows, r.status) for r in L.file_status(df).collect()}
    assert status == {"1.csv": (12, 11, 0, "failed"), "2.csv": (11, 10, 1, "loaded"), "3.csv": (0, 0, 0, "loaded")}
    failed = {r.file_name: r.file_failed for r in L.rejected_lines(df).collect()}
    assert failed == {"source_crm/cust_info_20020101_1.csv": True, "source_crm/cust_info_20020102_2.csv": False}


def test_timestamps_and_dates(spark):
    header = "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt"
    lines = [header, "1,K,N,5,R,2001-02-03 04:05:06,2001-02-03", "2,K,N,5,R,2001-02-03 24:00:00,",
             "3,K,N,2147483648,R,,", "4,K,N,-2147483648,R,2001-02-29,"]
    df = landing(spark, {"source_crm/prd_info_20020101_1.csv": lines})
    good = {r.prd_id: r for r in L.ingest_feed(df, "prd_info").collect()}
    assert set(good) == {1}
    assert good[1].prd_start_dt == dt.datetime(2001, 2, 3, 4, 5, 6)
    assert good[1].prd_end_dt == dt.datetime(2001, 2, 3)


def test_reading_csv_files_gives_the_stored_lines(spark, data_dir):
    stored = read_parquet_table(spark, os.path.join(data_dir, "sf0.001"), "landing_lines")
    rows = stored.orderBy("file_name", "line_no").collect()
    root = tempfile.mkdtemp(prefix="landing-")
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, lines in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    read_back = L.landing_lines_from_files(spark, root).collect()
    # The text reader drops a file's leading byte-order mark; it sits on the header line, which is skipped.
    expected = [(r.file_name, r.line_no, r.line.lstrip("\ufeff") if r.line_no == 1 else r.line) for r in rows]
    only_files, only_table = multiset_diff([tuple(r) for r in read_back], expected)
    assert not only_files and not only_table


def test_planted_fanout_and_double_current_products(spark):
    # Made-up rows: one customer with the same ERP id sent with and without its prefix.
    cust = S.silver_customers(spark.createDataFrame([(1, "CU1", "A", "B", "S", "M", D(2000, 1, 1)),
                                                     (2, "CU2", "C", "D", "S", "F", D(2000, 1, 1))], CRM_CUST_INFO))
    demo = S.silver_demographics(spark.createDataFrame([("NASCU1", D(1970, 1, 1), "M"), ("CU1", D(1970, 1, 1), "M")],
                                                       ERP_CUST_AZ12), D(2002, 1, 1))
    loc = S.silver_locations(spark.createDataFrame([("CU-1", "DE")], ERP_LOC_A101))
    assert [tuple(r) for r in Q.check_customer_join_fanout(cust, demo, loc).collect()] == [(1, 2)]
    ts = dt.datetime(2000, 1, 1)
    prd = S.silver_products(spark.createDataFrame([(1, "AB-CD-X1", "n", 1, "R", ts, None),
                                                   (2, "EF-GH-X1", "n", 1, "R", ts, None)], CRM_PRD_INFO))
    cat = spark.createDataFrame([("AB_CD", "c", "s", "Yes")], ERP_PX_CAT_G1V2)
    assert [tuple(r) for r in Q.check_single_current(prd, cat).collect()] == [("X1", 2)]
    missing = sorted(r.prd_id for r in Q.products_missing_category(prd, cat).collect())
    assert missing == [2]


def test_approximate_monthly_customers_stay_close(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    st = jobs.build_star(spark, folder)
    from tidemart.operators import trends as T
    approx = {r.order_month: r.approx_customers for r in T.monthly_customers_approx(st.fact).collect()}
    exact = {r.order_month: r.total_customers for r in T.sales_by_month(st.fact).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[m] - exact[m]) / max(exact[m], 1) for m in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_loads_publish_whole_layers_and_rerun_identically(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    wh = Warehouse(spark, root)
    land = read_parquet_table(spark, folder, "landing_lines")
    first = {r.table_name: tuple(r)[:5] for r in loads.bronze_load(spark, land, wh).collect()}
    sales_1 = sorted(map(tuple, wh.table("bronze", "crm_sales_details").collect()), key=str)
    second = {r.table_name: tuple(r)[:5] for r in loads.bronze_load(spark, land, wh).collect()}
    assert first == second
    assert sorted(map(tuple, spark.table("bronze.crm_sales_details").collect()), key=str) == sales_1
    ingest = L.ingest_feed(land, "sales_details").count()
    assert first["crm_sales_details"][3] == ingest

    summary = loads.warehouse_refresh(spark, land, wh, D(2002, 1, 1)).collect()
    assert len(summary) == 17
    counts = {(r.layer, r.table_name): r.rows for r in summary}
    for (layer, table), rows in counts.items():
        assert spark.table(f"{layer}.{table}").count() == rows
    assert counts[("gold", "fact_sales")] >= counts[("silver", "crm_sales_details")]
    stamps = spark.table("silver.crm_cust_info").select("dwh_create_date").distinct().count()
    assert stamps == 1
    assert spark.sql("SELECT count(*) FROM gold.report_customers").first()[0] == counts[("gold", "report_customers")]


def test_failed_write_keeps_the_published_table(spark, scratch):
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    wh = Warehouse(spark, root)
    run = wh.new_run_id()
    good = wh.write("silver", "t_keep", spark.range(3), run)
    wh.commit("silver", run, [good])
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(WarehouseLoadError, match="silver.t_keep"):
        wh.write("silver", "t_keep", broken, wh.new_run_id())
    assert sorted(r.id for r in spark.table("silver.t_keep").collect()) == [0, 1, 2]
    assert Warehouse(spark, root).published("silver")["t_keep"] == good.path


def test_star_without_broadcast_equals_star_with_it(spark, data_dir, monkeypatch):
    from tidemart.operators import joins
    from tidemart.operators import reports as R

    folder = os.path.join(data_dir, "sf0.001")
    st = jobs.build_star(spark, folder)
    fact_b = [tuple(r) for r in st.fact.collect()]
    report_b = [tuple(r) for r in R.report_customers(st.fact, st.customers, D(2002, 1, 1)).collect()]
    # Dimensions above this bound are joined by shuffle, with NULL and hot keys split off.
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    from tidemart.operators import star as G
    G_fact = G.fact_sales(st.silver["crm_sales_details"], st.products, st.customers)
    fact_s = [tuple(r) for r in G_fact.collect()]
    report_s = [tuple(r) for r in R.report_customers(G_fact, st.customers, D(2002, 1, 1)).collect()]
    assert multiset_diff(fact_b, fact_s) == ([], [])
    assert multiset_diff(report_b, report_s) == ([], [])


def test_loaded_layers_equal_their_queries(spark, data_dir, scratch):
    from tidemart.schemas import FEED_TABLES

    folder = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch))
    land = read_parquet_table(spark, folder, "landing_lines")
    summary = {r.table_name: r for r in loads.bronze_load(spark, land, wh).collect()}
    status = L.file_status(land).collect()
    for feed, table in FEED_TABLES.items():
        expected = [tuple(r)[2:] for r in L.ingest_feed(land, feed).collect()]
        got = [tuple(r) for r in wh.table("bronze", table).collect()]
        assert multiset_diff(got, expected) == ([], []), table
        mine = [s for s in status if s.feed == feed]
        row = summary[table]
        assert (row.files, row.failed_files, row.rows_loaded, row.rejected_lines) == (
            len(mine), sum(s.status == "failed" for s in mine), len(expected), sum(s.bad_lines for s in mine))
    bronze = {t: wh.table("bronze", t) for t in FEED_TABLES.values()}
    silver_rows = {r.table_name: r.rows_written for r in loads.silver_load(spark, bronze, wh, D(2002, 1, 1)).collect()}
    built = S.build_silver(bronze, D(2002, 1, 1))
    for table, df in built.items():
        got = [tuple(r) for r in wh.table("silver", table).drop("dwh_create_date").collect()]
        assert multiset_diff(got, [tuple(r) for r in df.collect()]) == ([], []), table
        assert silver_rows[table] == len(got)
    silver_tables = {t: wh.table("silver", t) for t in FEED_TABLES.values()}
    gold_rows = {r.table_name: r.rows for r in loads.gold_publish(spark, silver_tables, wh, D(2002, 1, 1)).collect()}
    from tidemart.operators import reports as R
    from tidemart.operators import star as G

    s = {t: df.drop("dwh_create_date") for t, df in silver_tables.items()}
    customers = G.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    products = G.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    fact = G.fact_sales(s["crm_sales_details"], products, customers)
    expected = {"dim_customers": customers, "dim_products": products, "fact_sales": fact,
                "report_customers": R.report_customers(fact, customers, D(2002, 1, 1)),
                "report_products": R.report_products(fact, products, D(2002, 1, 1))}
    for table, df in expected.items():
        got = [tuple(r) for r in spark.table(f"gold.{table}").collect()]
        assert multiset_diff(got, [tuple(r) for r in df.collect()]) == ([], []), table
        assert gold_rows[table] == len(got)


def test_carriage_returns_count_as_text_but_one_at_the_end(spark):
    rows = [("d/CUST_AZ12_20200101_1.csv", i, line) for i, line in enumerate([
        "cid,bdate,gen", "C1,1980-01-01,Male\r", "C2,1980-01-01,Male\r\r", "C3,1980-01-01\r,Male"], 1)]
    rows += [("d/PRD_x.csv", 2, "?")]
    rows += [("d/sales_details_20200230_1.csv", i, line) for i, line in enumerate([
        "header", "SO1,P,1,20000101,20000101,20000101,5,1,5\r", "SO2,P,1,20000101,20000101,20000101,5,1,5\r\r",
        "SO3,P,1\r,20000101,20000101,20000101,5,1,5"], 1)]
    landing = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    people = {r.cid: r.gen for r in L.ingest_feed(landing, "CUST_AZ12").collect()}
    assert people == {"C1": "Male", "C2": "Male\r"}
    assert [r.sls_ord_num for r in L.ingest_feed(landing, "sales_details").collect()] == ["SO1"]
    summary = {(r.delivery_date, r.feed, r.reason): (r.rejected_lines, r.data_lines) for r in L.quarantine_summary(landing).collect()}
    assert summary == {(dt.date(2020, 1, 1), "CUST_AZ12", "conversion"): (1, 3), (None, "sales_details", "conversion"): (2, 3),
                       (None, "", "unknown_feed"): (1, 1)}


def test_failed_publish_leaves_every_table_and_roots_do_not_mix(spark, scratch, monkeypatch):
    first, second = (Warehouse(spark, f"{scratch}/publish-{x}") for x in "ab")
    layer = "publish_test"

    def load(house, n):
        run = house.new_run_id()
        house.commit(layer, run, [house.write(layer, t, spark.range(n), run) for t in ("t1", "t2")])

    load(first, 3)
    load(second, 5)
    assert first.table(layer, "t1").count() == 3 and second.table(layer, "t1").count() == 5
    register = Warehouse._register

    def stops(self, layer, paths):
        register(self, layer, dict(list(paths.items())[:1]))
        monkeypatch.setattr(Warehouse, "_register", register)
        raise RuntimeError("catalog lost")

    monkeypatch.setattr(Warehouse, "_register", stops)
    with pytest.raises(RuntimeError):
        load(second, 7)
    assert [spark.table(f"{layer}.{t}").count() for t in ("t1", "t2")] == [5, 5]
    assert second.table(layer, "t1").count() == 5


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_null_line_is_bad_in_both_ansi_modes(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        lines = landing(spark, {"source_erp/CUST_AZ12_20020101_1.csv": ["cid,bdate,gen", None, "CU1,,F"]})
        assert [(r.line_no, r.reason) for r in L.rejected_lines(lines).collect()] == [(2, "field_count")]
        assert [r.cid for r in L.ingest_feed(lines, "CUST_AZ12").collect()] == ["CU1"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_a_load_parses_its_lines_once(spark, data_dir, monkeypatch):
    parses = []
    parse = L.parse_lines
    monkeypatch.setattr(L, "parse_lines", lambda *args: parses.append(1) or parse(*args))
    land = read_parquet_table(spark, f"{data_dir}/sf0.001", "landing_lines")
    rows = L.ingest_feed(land, "prd_info")
    stored = [rows.inputFiles(), parses.copy()]
    assert stored[1] == [1] and all("/landing-" in path and "__part=prd_info" in path for path in stored[0])
    loads.bronze_load(spark, land, Warehouse(spark, tempfile.mkdtemp(prefix="tidemart-once-"))).collect()
    assert parses == [1, 1]


@pytest.mark.parametrize("killed", [False, True])
def test_a_snapshot_never_mixes_runs(spark, monkeypatch, killed):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tidemart-snapshot-"))

    def publish(value):
        run_id = warehouse.new_run_id()
        tables = {name: spark.createDataFrame([(value,)], "key int") for name in ("dim_a", "fact_a")}
        warehouse.commit("snap", run_id, warehouse.write_all("snap", tables, run_id))

    def seen():
        snapshot = warehouse.snapshot("snap")
        snapshot.register("bound_")
        return {spark.table(f"bound_{name}").first().key for name in snapshot.paths}

    publish(1)
    between = []
    run_sql = type(spark).sql

    def sql(self, text, *args, **kwargs):
        if "SET LOCATION" in text:
            between.append(seen())  # a reader at every table's switch
            if killed and len(between) == 2:
                monkeypatch.undo()
                monkeypatch.setattr(warehouse, "_register", lambda *_: None)  # a killed process restores nothing
                raise KeyboardInterrupt
        return run_sql(self, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", sql)
    if killed:
        with pytest.raises(KeyboardInterrupt):
            publish(2)
    else:
        publish(2)
    assert between == [{1}, {1}] and seen() == ({1} if killed else {2})
    monkeypatch.undo()
    warehouse.attach("snap")
    assert {spark.table(f"snap.{name}").first().key for name in ("dim_a", "fact_a")} == ({1} if killed else {2})


def test_one_failing_table_publishes_nothing(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tidemart-failing-"))
    good = spark.range(3)
    bad = good.select(F.raise_error(F.lit("no such row")).alias("x"))
    with pytest.raises(WarehouseLoadError, match="bad_table"):
        warehouse.write_all("part", {"good_table": good, "bad_table": bad}, warehouse.new_run_id())
    assert warehouse.snapshot("part").paths == {}
