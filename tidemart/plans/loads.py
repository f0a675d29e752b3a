"""The warehouse's load jobs: bronze from delivered CSV, silver from bronze, gold from silver.

Each load writes all of its layer's tables as one run of a :class:`Warehouse`
and publishes them together, then returns a small per-table summary.
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidemart.operators import reports, silver, star
from tidemart.plans.warehouse import Warehouse, WarehouseLoadError
from tidemart.schemas import BRONZE_SCHEMAS, FEED_TABLES
from tidemart.sources import landing as L
from tidemart.sources.tables import conform

log = logging.getLogger(__name__)

BRONZE_SUMMARY = StructType([
    StructField("table_name", StringType()), StructField("files", LongType()),
    StructField("failed_files", LongType()), StructField("rows_loaded", LongType()),
    StructField("rejected_lines", LongType()), StructField("seconds", DoubleType()),
])
SILVER_SUMMARY = StructType([
    StructField("table_name", StringType()), StructField("rows_written", LongType()),
    StructField("seconds", DoubleType()),
])
GOLD_SUMMARY = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])
REFRESH_SUMMARY = StructType([
    StructField("layer", StringType()), StructField("table_name", StringType()),
    StructField("rows", LongType()),
])

# Namespace of the quarantined CSV lines, kept apart from the bronze tables.
QUARANTINE = "quarantine"


def bronze_load(spark: SparkSession, landing: DataFrame, warehouse: Warehouse,
                max_errors: int = L.MAX_BAD_LINES) -> DataFrame:
    """Replace the six bronze tables with the good lines of the delivered feeds.

    Rejected lines are written to ``quarantine.landing_rejects`` with their file,
    line number and reason. The lines are parsed once. Returns ``table_name, files, failed_files,
    rows_loaded, rejected_lines, seconds``.
    """
    started = time.perf_counter()
    parsed = L.store_lines(landing)
    status = L.parsed_status(parsed, max_errors).persist()
    try:
        per_feed = {r["feed"]: r for r in (
            status.groupBy("feed")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.when(F.col("status") == "failed", 1)).alias("failed_files"),
                 F.sum("bad_lines").alias("rejected_lines"))
            .where(F.col("feed").isin(list(FEED_TABLES))).collect())}
        run_id = warehouse.new_run_id()
        rows = {table: conform(L.parsed_feed(parsed, feed, status), BRONZE_SCHEMAS[table])
                for feed, table in FEED_TABLES.items()}
        writes = {write.table_name: write for write in warehouse.write_all("bronze", rows, run_id)}
        rejects = warehouse.write(QUARANTINE, "landing_rejects", L.parsed_rejects(parsed, status), run_id)
    finally:
        status.unpersist()
    warehouse.commit("bronze", run_id, writes.values())
    warehouse.commit(QUARANTINE, run_id, [rejects])
    log.info("bronze load took %.2fs", time.perf_counter() - started)
    out = []
    for feed, table in FEED_TABLES.items():
        s = per_feed.get(feed)
        out.append((table, int(s["files"]) if s else 0, int(s["failed_files"]) if s else 0,
                    writes[table].rows, int(s["rejected_lines"] or 0) if s else 0, writes[table].seconds))
    return spark.createDataFrame(out, BRONZE_SUMMARY)


def load_timestamp(spark: SparkSession) -> dt.datetime:
    """The session's local wall-clock time, used to stamp every row of one load."""
    return spark.range(1).select(F.localtimestamp().alias("t")).first()["t"]


def silver_load(spark: SparkSession, bronze: dict[str, DataFrame], warehouse: Warehouse,
                as_of: dt.date) -> DataFrame:
    """Replace the six silver tables with the cleansed bronze tables, stamped with ``dwh_create_date``.

    Returns ``table_name, rows_written, seconds``.
    """
    started = time.perf_counter()
    loaded_at = load_timestamp(spark)
    run_id = warehouse.new_run_id()
    writes = warehouse.write_all("silver", {
        table: silver.audit_stamp(df, loaded_at) for table, df in silver.build_silver(bronze, as_of).items()}, run_id)
    warehouse.commit("silver", run_id, writes)
    log.info("silver load took %.2fs", time.perf_counter() - started)
    return spark.createDataFrame([(w.table_name, w.rows, w.seconds) for w in writes], SILVER_SUMMARY)


def gold_publish(spark: SparkSession, silver_tables: dict[str, DataFrame], warehouse: Warehouse,
                 as_of: dt.date) -> DataFrame:
    """Build and publish the star schema and both reports from one silver snapshot.

    The fact is built from the dimension tables as written in this run, so its
    surrogate keys agree with the published dimensions. Both reports share one pass
    over the fact. Returns ``table_name, rows``.
    """
    s = {k: v.drop("dwh_create_date") if "dwh_create_date" in v.columns else v
         for k, v in silver_tables.items()}
    run_id = warehouse.new_run_id()
    w_cust, w_prod = warehouse.write_all("gold", {
        "dim_customers": star.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        "dim_products": star.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])}, run_id)
    customers, products = warehouse.read_written(w_cust), warehouse.read_written(w_prod)
    w_fact = warehouse.write("gold", "fact_sales", star.fact_sales(
        s["crm_sales_details"], products, customers), run_id)
    fact = warehouse.read_written(w_fact)
    per_customer, per_product = reports.customer_and_product_totals(fact, w_fact.rows)
    writes = [w_cust, w_prod, w_fact, *warehouse.write_all("gold", {
        "report_customers": reports.report_customers(fact, customers, as_of, w_fact.rows, per_customer),
        "report_products": reports.report_products(fact, products, as_of, w_fact.rows, per_product)}, run_id)]
    warehouse.commit("gold", run_id, writes)
    return spark.createDataFrame([(w.table_name, w.rows) for w in writes], GOLD_SUMMARY)


def _refresh_silver(spark: SparkSession, warehouse: Warehouse, as_of: dt.date) -> dict[str, int]:
    """Load silver from the published bronze tables; rows per table."""
    published = warehouse.snapshot("bronze")
    bronze = {t: published.table(t) for t in BRONZE_SCHEMAS}
    return {r["table_name"]: r["rows_written"] for r in silver_load(spark, bronze, warehouse, as_of).collect()}


def _refresh_gold(spark: SparkSession, warehouse: Warehouse, as_of: dt.date) -> dict[str, int]:
    """Publish gold from the published silver tables; rows per table."""
    published = warehouse.snapshot("silver")
    silver_tables = {t: published.table(t) for t in BRONZE_SCHEMAS}
    return {r["table_name"]: r["rows"] for r in gold_publish(spark, silver_tables, warehouse, as_of).collect()}


def warehouse_refresh(spark: SparkSession, landing: DataFrame, warehouse: Warehouse,
                      as_of: dt.date) -> DataFrame:
    """Run bronze, silver and gold in order from delivered CSV lines; stop at the first failing layer.

    Each layer reads the tables the previous layer published. Returns ``layer,
    table_name, rows`` for the six bronze, six silver and five gold tables.
    """
    layers = {"bronze": {r["table_name"]: r["rows_loaded"] for r in bronze_load(spark, landing, warehouse).collect()}}
    layers["silver"] = _refresh_silver(spark, warehouse, as_of)
    layers["gold"] = _refresh_gold(spark, warehouse, as_of)
    rows = [(layer, table, n) for layer, tables in layers.items() for table, n in tables.items()]
    return spark.createDataFrame(rows, REFRESH_SUMMARY)


def resume_refresh(spark: SparkSession, warehouse: Warehouse, as_of: dt.date) -> DataFrame:
    """Finish a refresh that stopped after a layer, from the tables that this layer published.

    A layer is unfinished when it was last published before the layer it is built from, or never;
    it and all later ones are built anew, and finished layers are not touched. Returns ``layer,
    table_name, rows, rebuilt``. Without published bronze tables there is nothing to resume.
    """
    source_run, bronze = warehouse.last_run("bronze")
    if not source_run:
        raise WarehouseLoadError("no bronze tables are published; run the whole refresh")
    rows, rebuilt = [("bronze", table, n, False) for table, n in bronze.items()], False
    for layer, refresh in (("silver", _refresh_silver), ("gold", _refresh_gold)):
        run, tables = warehouse.last_run(layer)
        rebuilt = rebuilt or run < source_run
        if rebuilt:
            tables = refresh(spark, warehouse, as_of)
        rows += [(layer, table, n, rebuilt) for table, n in tables.items()]
        source_run = run
    return spark.createDataFrame(rows, StructType([*REFRESH_SUMMARY.fields, StructField("rebuilt", BooleanType())]))
