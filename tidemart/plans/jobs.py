"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds one Parquet table per feed (``crm_cust_info.parquet`` ...
``erp_px_cat_g1v2.parquet``, ``landing_lines.parquet``). Every job reads the
whole of the tables it needs and returns a DataFrame; the load jobs also
write the warehouse layers under the session's warehouse folder (or
``warehouse_dir``) and return their summaries.

``as_of`` stands for the reporting date: it fixes ages, recency and the
plausible range of birth dates. The delivered data is reported as of
2002-01-01, which is the default.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.codes import EARLIEST_BIRTHDATE
from tidemart.operators import customers as CU
from tidemart.operators import products as PR
from tidemart.operators import quality as Q
from tidemart.operators import reports as R
from tidemart.operators import silver as S
from tidemart.operators import star as G
from tidemart.operators import trends as T
from tidemart.plans import loads
from tidemart.plans.warehouse import Warehouse
from tidemart.schemas import BRONZE_SCHEMAS, FEED_TABLES
from tidemart.sources import landing as L
from tidemart.sources.tables import conform, read_bronze, read_parquet_table

REPORTING_DATE = dt.date(2002, 1, 1)


def _bronze(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, name)


@dataclass
class Star:
    """Silver tables, both dimensions and the fact of one load."""
    silver: dict[str, DataFrame]
    customers: DataFrame
    products: DataFrame
    fact: DataFrame

    def sales_lines(self) -> int:
        """Rows of the sales table, read from its files' footers; the fact has about as many."""
        return self.silver["crm_sales_details"].count()


def build_silver_tables(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> dict[str, DataFrame]:
    return S.build_silver(read_bronze(spark, tables_dir), as_of)


def build_customer_tables(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> list[DataFrame]:
    """Silver customers, demographics and locations: the three tables of the customer dimension."""
    return [silver_customers(spark, tables_dir), silver_demographics(spark, tables_dir, as_of),
            silver_locations(spark, tables_dir)]


def build_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    prd = S.silver_products(_bronze(spark, tables_dir, "crm_prd_info"))
    cat = S.silver_categories(_bronze(spark, tables_dir, "erp_px_cat_g1v2"))
    return G.dim_products(prd, cat)


def build_star(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> Star:
    """Silver tables, the two dimensions (each stored once, both at the same time) and the fact built from them."""
    s = build_silver_tables(spark, tables_dir, as_of)
    with ThreadPoolExecutor(2) as pool:
        numbered = [pool.submit(G.dim_customers, s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
                    pool.submit(G.dim_products, s["crm_prd_info"], s["erp_px_cat_g1v2"])]
        customers, products = (dimension.result() for dimension in numbered)
    fact = G.fact_sales(s["crm_sales_details"], products, customers)
    return Star(s, customers, products, fact)


# Landing files and loads ---------------------------------------------------------------------

def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir, "landing_lines")


def ingest_sales_details_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ingest_feed(_landing(spark, tables_dir), "sales_details")


def ingest_cust_info_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ingest_feed(_landing(spark, tables_dir), "cust_info")


def ingest_prd_info_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ingest_feed(_landing(spark, tables_dir), "prd_info")


def ingest_cust_az12_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ingest_feed(_landing(spark, tables_dir), "CUST_AZ12")


def ingest_loc_a101_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ingest_feed(_landing(spark, tables_dir), "LOC_A101")


def ingest_px_cat_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ingest_feed(_landing(spark, tables_dir), "PX_CAT_G1V2")


def landing_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.file_status(_landing(spark, tables_dir))


def rejected_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.rejected_lines(_landing(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landing lines per delivery date, feed and reason."""
    return L.quarantine_summary(_landing(spark, tables_dir))


def delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that loading the delivery would keep, add and remove, per bronze table; nothing is loaded."""
    parsed = L.store_lines(_landing(spark, tables_dir))
    status = L.parsed_status(parsed)
    changes = [Q.table_changes(_bronze(spark, tables_dir, table), conform(L.parsed_feed(parsed, feed, status), BRONZE_SCHEMAS[table]))
               .select(F.lit(table).alias("table_name"), "*") for feed, table in FEED_TABLES.items()]
    return reduce(DataFrame.unionByName, changes)


def bronze_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return loads.bronze_load(spark, _landing(spark, tables_dir), Warehouse(spark, warehouse_dir))


def silver_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                as_of: dt.date = REPORTING_DATE) -> DataFrame:
    return loads.silver_load(spark, read_bronze(spark, tables_dir), Warehouse(spark, warehouse_dir), as_of)


def gold_publish(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                 as_of: dt.date = REPORTING_DATE) -> DataFrame:
    """Cleanse the bronze tables as one silver load, then publish gold from that load."""
    wh = Warehouse(spark, warehouse_dir)
    loads.silver_load(spark, read_bronze(spark, tables_dir), wh, as_of).collect()
    published = wh.snapshot("silver")
    return loads.gold_publish(spark, {t: published.table(t) for t in FEED_TABLES.values()}, wh, as_of)


def warehouse_refresh(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                      as_of: dt.date = REPORTING_DATE) -> DataFrame:
    return loads.warehouse_refresh(spark, _landing(spark, tables_dir), Warehouse(spark, warehouse_dir), as_of)


# Silver ------------------------------------------------------------------------------------------

def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.silver_customers(_bronze(spark, tables_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.silver_products(_bronze(spark, tables_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.silver_sales(_bronze(spark, tables_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    return S.silver_demographics(_bronze(spark, tables_dir, "erp_cust_az12"), as_of)


def silver_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.silver_locations(_bronze(spark, tables_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.silver_categories(_bronze(spark, tables_dir, "erp_px_cat_g1v2"))


def customer_version_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.customer_version_ranks(_bronze(spark, tables_dir, "crm_cust_info"))


def customer_rows_lookup(spark: SparkSession, tables_dir: str, cst_id: int = 11000) -> DataFrame:
    return Q.lookup_rows(_bronze(spark, tables_dir, "crm_cust_info"), "cst_id", cst_id)


def sales_preview(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    sales = S.silver_sales(_bronze(spark, tables_dir, "crm_sales_details"))
    return Q.preview(sales, [F.col(c).asc_nulls_first() for c in sales.columns], n)


# Gold --------------------------------------------------------------------------------------------

def dim_customers(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    return G.dim_customers(*build_customer_tables(spark, tables_dir, as_of))


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_products(spark, tables_dir)


def fact_sales(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    return build_star(spark, tables_dir, as_of).fact


def report_customers(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    st = build_star(spark, tables_dir, as_of)
    return R.report_customers(st.fact, st.customers, as_of, st.sales_lines())


def report_products(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    st = build_star(spark, tables_dir, as_of)
    return R.report_products(st.fact, st.products, as_of, st.sales_lines())


def sales_with_customers(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    st = build_star(spark, tables_dir, as_of)
    return R.sales_with_customers(st.fact, st.customers, as_of)


def sales_with_products(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    st = build_star(spark, tables_dir, as_of)
    return R.sales_with_products(st.fact, st.products)


def monthly_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per product category."""
    st = build_star(spark, tables_dir)
    return PR.monthly_category_sales(st.fact, st.products)


def customer_country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, customers and orders per customer country."""
    st = build_star(spark, tables_dir)
    return CU.customer_country_sales(st.fact, st.customers, st.sales_lines())


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning customers and their sales by month of first order."""
    return CU.customer_cohort_retention(build_star(spark, tables_dir).fact)


def product_gross_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross margin per product, costed at the version valid on each order date."""
    return PR.product_gross_margin(silver_sales(spark, tables_dir), silver_products(spark, tables_dir))


# Trends ------------------------------------------------------------------------------------------

def sales_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.sales_by_year_month(build_star(spark, tables_dir).fact)


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.sales_by_month(build_star(spark, tables_dir).fact)


def sales_by_month_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.sales_by_month_label(build_star(spark, tables_dir).fact)


def yearly_sales_and_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.yearly_sales_and_price(build_star(spark, tables_dir).fact)


def running_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.running_sales(build_star(spark, tables_dir).fact)


def running_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.running_sales_by_year(build_star(spark, tables_dir).fact)


def running_average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.running_average_price(build_star(spark, tables_dir).fact)


def monthly_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.monthly_customers_approx(build_star(spark, tables_dir).fact)


# Products and customers --------------------------------------------------------------------------

def yearly_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = build_star(spark, tables_dir)
    return PR.yearly_product_sales(st.fact, st.products)


def product_sales_vs_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = build_star(spark, tables_dir)
    return PR.product_sales_vs_average(st.fact, st.products)


def product_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = build_star(spark, tables_dir)
    return PR.product_year_over_year(st.fact, st.products)


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = build_star(spark, tables_dir)
    return PR.sales_by_category(st.fact, st.products)


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = build_star(spark, tables_dir)
    return PR.category_share(st.fact, st.products)


def product_cost_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.product_cost_bands(build_products(spark, tables_dir))


def cost_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.cost_band_counts(build_products(spark, tables_dir))


def customer_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CU.customer_spending(build_star(spark, tables_dir).fact)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CU.customer_segments(build_star(spark, tables_dir).fact)


def customer_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CU.customer_segment_counts(build_star(spark, tables_dir).fact)


# Quality checks ----------------------------------------------------------------------------------

def _raw_failures(spark: SparkSession, tables_dir: str, as_of: dt.date) -> list[DataFrame]:
    """Failures of the checks on raw tables; each table is read once."""
    return [
        Q.count_failures(_bronze(spark, tables_dir, "crm_cust_info"),
                         {"check_whitespace_names": [Q.untrimmed("cst_firstname")]}, {"check_customer_keys": "cst_id"}),
        Q.count_failures(_bronze(spark, tables_dir, "crm_prd_info"), {
            "check_product_nulls": [Q.any_null(["prd_cost", "prd_line", "prd_end_dt"])],
            "check_whitespace_products": [Q.untrimmed("prd_nm")],
            "check_product_cost": [Q.missing_or_negative("prd_cost")],
            "check_product_date_order": [Q.out_of_order("prd_start_dt", "prd_end_dt")],
        }, {"check_product_keys": "prd_id"}),
        Q.count_failures(_bronze(spark, tables_dir, "crm_sales_details"), {
            "check_sales_nulls": [Q.any_null(["sls_sales", "sls_price"])],
            "check_whitespace_orders": [Q.untrimmed("sls_ord_num")],
            "check_sales_int_dates": [Q.unreal_date(c) for c in Q.SALES_DATE_COLUMNS],
        }),
        Q.count_failures(_bronze(spark, tables_dir, "erp_cust_az12"),
                         {"check_birthdate_range": [Q.out_of_range("bdate", EARLIEST_BIRTHDATE, as_of)]}),
    ]


def check_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_primary_key(_bronze(spark, tables_dir, "crm_cust_info"), "cst_id")


def check_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_primary_key(_bronze(spark, tables_dir, "crm_prd_info"), "prd_id")


def check_product_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_not_null(_bronze(spark, tables_dir, "crm_prd_info"), ["prd_cost", "prd_line", "prd_end_dt"])


def check_sales_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_not_null(_bronze(spark, tables_dir, "crm_sales_details"), ["sls_sales", "sls_price"])


def check_whitespace_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_whitespace(_bronze(spark, tables_dir, "crm_cust_info"), "cst_firstname")


def check_whitespace_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_whitespace(_bronze(spark, tables_dir, "crm_prd_info"), "prd_nm")


def check_whitespace_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_whitespace(_bronze(spark, tables_dir, "crm_sales_details"), "sls_ord_num")


def check_product_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_non_negative(_bronze(spark, tables_dir, "crm_prd_info"), "prd_cost")


def check_product_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_date_order(_bronze(spark, tables_dir, "crm_prd_info"), "prd_start_dt", "prd_end_dt")


def check_sales_int_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_int_dates(_bronze(spark, tables_dir, "crm_sales_details"), Q.SALES_DATE_COLUMNS,
                             ["sls_ord_num", "sls_prd_key", "sls_cust_id"])


def check_birthdate_range(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    return Q.check_date_range(_bronze(spark, tables_dir, "erp_cust_az12"), "bdate", EARLIEST_BIRTHDATE, as_of)


def check_customer_join_fanout(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    return Q.check_customer_join_fanout(*build_customer_tables(spark, tables_dir, as_of))


def check_single_current_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    prd = S.silver_products(_bronze(spark, tables_dir, "crm_prd_info"))
    cat = S.silver_categories(_bronze(spark, tables_dir, "erp_px_cat_g1v2"))
    return Q.check_single_current(prd, cat)


def check_fact_orphan_customers(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    st = build_star(spark, tables_dir, as_of)
    return Q.check_orphans(st.fact, st.customers, "customer_key")


def check_fact_orphan_products(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    st = build_star(spark, tables_dir, as_of)
    return Q.check_orphans(st.fact, st.products, "product_key")


def distinct_raw_genders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.distinct_values(_bronze(spark, tables_dir, "erp_cust_az12"), ["gen"])


def distinct_category_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.distinct_values(_bronze(spark, tables_dir, "erp_px_cat_g1v2"), ["id"])


def distinct_dim_genders(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    rows = G.unnumbered_dim_customers(*build_customer_tables(spark, tables_dir, as_of))
    return Q.distinct_values(rows, ["gender"])


def gender_reconciliation(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    return Q.gender_reconciliation(*build_customer_tables(spark, tables_dir, as_of))


def products_with_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    prd = S.silver_products(_bronze(spark, tables_dir, "crm_prd_info"))
    sales = S.silver_sales(_bronze(spark, tables_dir, "crm_sales_details"))
    return Q.products_with_sales(prd, sales)


def products_missing_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    prd = S.silver_products(_bronze(spark, tables_dir, "crm_prd_info"))
    cat = S.silver_categories(_bronze(spark, tables_dir, "erp_px_cat_g1v2"))
    return Q.products_missing_category(prd, cat)


def quality_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    """All sixteen row-returning checks over one load, one pass/fail row each.

    Repeated customers and current products are counted in the dimensions, which hold every joined row.
    """
    st = build_star(spark, tables_dir, as_of)
    repeated = {"check_customer_join_fanout": Q.repeated_values(st.customers, "customer_id"),
                "check_single_current_product": Q.repeated_values(st.products, "product_number"),
                "products_missing_category": Q.products_missing_category(st.silver["crm_prd_info"], st.silver["erp_px_cat_g1v2"])}
    orphans = {"check_fact_orphan_customers": (st.customers, "customer_key"),
               "check_fact_orphan_products": (st.products, "product_key")}
    return Q.summarize_checks([*_raw_failures(spark, tables_dir, as_of), Q.count_rows(repeated),
                               Q.count_orphans(st.fact, orphans)])
