"""Silver layer: one cleansing function per bronze table.

Each function takes the bronze DataFrame and returns the cleansed one. None
of them changes the row grain except ``silver_customers`` (newest record per
id) and ``silver_demographics`` (drops implausible birth dates); all others
are single projections that run without a shuffle, apart from the end-date
window of ``silver_products``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions import cleanse as C
from tidemart.functions.codes import (
    CRM_GENDER,
    ERP_GENDER,
    ERP_ID_PREFIX,
    MARITAL_STATUS,
    PRODUCT_LINE,
)
from tidemart.functions.dates import date_from_yyyymmdd
from tidemart.operators.keys import latest_per_key, next_in_key, rank_versions

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                    "cst_marital_status", "cst_gndr", "cst_create_date"]


def customer_version_order() -> list[Column]:
    """Newest create date first (NULL dates last), then the other columns ascending, NULL first."""
    return [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in
        ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]


def customer_version_ranks(crm_cust_info: DataFrame) -> DataFrame:
    """Every CRM row with a known id, ranked 1, 2, ... within its id, newest first."""
    rows = crm_cust_info.where(F.col("cst_id").isNotNull()).select(*CUSTOMER_COLUMNS)
    return rank_versions(rows, ["cst_id"], customer_version_order())


def silver_customers(crm_cust_info: DataFrame) -> DataFrame:
    """Drop rows without id, keep each id's newest record, trim names, decode the codes."""
    latest = latest_per_key(crm_cust_info.where(F.col("cst_id").isNotNull()).select(*CUSTOMER_COLUMNS),
                            ["cst_id"], customer_version_order())
    return latest.select(
        "cst_id",
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        C.decode("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
    )


def derive_end_dates(df: DataFrame, key: str, start: str, tie: str, name: str) -> DataFrame:
    """Add ``name``: the day before the next version of the same ``key`` starts; NULL for the last.

    Versions are ordered by ``start`` (NULL first) then ``tie``; hot keys are
    handled without gathering their versions in one task.
    """
    order = [F.col(start).asc_nulls_first(), F.col(tie).asc_nulls_first()]
    with_next = next_in_key(df, key, order, start, "__next_start")
    return (with_next.withColumn(name, F.date_sub(F.col("__next_start").cast("date"), 1))
            .drop("__next_start"))


def screen_future_dates(df: DataFrame, col: str, as_of: dt.date, mode: str = "drop") -> DataFrame:
    """Screen dates after ``as_of``: ``drop`` keeps rows dated up to ``as_of`` (NULL dates go too);
    ``null`` keeps every row and blanks the later dates."""
    if mode == "drop":
        return df.where(F.col(col) <= F.lit(as_of))
    if mode == "null":
        return df.withColumn(col, F.when(F.col(col) <= F.lit(as_of), F.col(col)))
    raise ValueError(f"unknown mode {mode!r}")


def audit_stamp(df: DataFrame, loaded_at: dt.datetime, name: str = "dwh_create_date") -> DataFrame:
    """Add the load time as a last ``TIMESTAMP_NTZ`` column, equal for every row."""
    return df.withColumn(name, F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz"))


def silver_products(crm_prd_info: DataFrame) -> DataFrame:
    """Split the key, fill cost, decode the line and derive end dates from the next version.

    The source end date is discarded. A version ends the day before the next
    version of the same raw key starts (versions ordered by start, NULL first,
    then ``prd_id``); the last version stays open.
    """
    ended = derive_end_dates(crm_prd_info.drop("prd_end_dt"), "prd_key", "prd_start_dt", "prd_id", "__end")
    return ended.select(
        "prd_id",
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        C.decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("__end").alias("prd_end_dt"),
    )


def silver_sales(crm_sales_details: DataFrame) -> DataFrame:
    """Turn yyyymmdd integers into dates and repair sales and price from the raw line.

    One projection, no shuffle: both repairs read the raw columns of the same row.
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return crm_sales_details.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        date_from_yyyymmdd("sls_order_dt").alias("sls_order_dt"),
        date_from_yyyymmdd("sls_ship_dt").alias("sls_ship_dt"),
        date_from_yyyymmdd("sls_due_dt").alias("sls_due_dt"),
        C.repaired_sales(s, q, p).alias("sls_sales"),
        F.col(q).alias("sls_quantity"),
        C.repaired_price(s, q, p).alias("sls_price"),
    )


def silver_demographics(erp_cust_az12: DataFrame, as_of: dt.date, future_dates: str = "drop") -> DataFrame:
    """Strip the NAS prefix, screen birth dates after ``as_of`` and decode gender.

    By default rows born after ``as_of`` or without a birth date are dropped;
    ``future_dates="null"`` keeps them and blanks the later dates instead.
    """
    return screen_future_dates(erp_cust_az12, "bdate", as_of, future_dates).select(
        C.strip_prefix("cid", ERP_ID_PREFIX).alias("cid"),
        "bdate",
        C.decode("gen", ERP_GENDER).alias("gen"),
    )


def silver_locations(erp_loc_a101: DataFrame) -> DataFrame:
    """Remove hyphens from customer ids and normalise country codes and blanks."""
    return erp_loc_a101.select(
        C.remove_all("cid", "-").alias("cid"),
        C.normalize_country("cntry").alias("cntry"),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame) -> DataFrame:
    """The category table, copied unchanged."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance")


def build_silver(bronze: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables, keyed by the bronze names."""
    return {
        "crm_cust_info": silver_customers(bronze["crm_cust_info"]),
        "crm_prd_info": silver_products(bronze["crm_prd_info"]),
        "crm_sales_details": silver_sales(bronze["crm_sales_details"]),
        "erp_cust_az12": silver_demographics(bronze["erp_cust_az12"], as_of),
        "erp_loc_a101": silver_locations(bronze["erp_loc_a101"]),
        "erp_px_cat_g1v2": silver_categories(bronze["erp_px_cat_g1v2"]),
    }
