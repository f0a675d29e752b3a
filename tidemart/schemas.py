"""Declared schemas of the bronze feeds and the names of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CRM_CUST_INFO = _schema(
    ("cst_id", LongType()),
    ("cst_key", StringType()),
    ("cst_firstname", StringType()),
    ("cst_lastname", StringType()),
    ("cst_marital_status", StringType()),
    ("cst_gndr", StringType()),
    ("cst_create_date", DateType()),
)

CRM_PRD_INFO = _schema(
    ("prd_id", LongType()),
    ("prd_key", StringType()),
    ("prd_nm", StringType()),
    ("prd_cost", IntegerType()),
    ("prd_line", StringType()),
    ("prd_start_dt", TimestampNTZType()),
    ("prd_end_dt", TimestampNTZType()),
)

CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", StringType()),
    ("sls_prd_key", StringType()),
    ("sls_cust_id", LongType()),
    ("sls_order_dt", IntegerType()),
    ("sls_ship_dt", IntegerType()),
    ("sls_due_dt", IntegerType()),
    ("sls_sales", IntegerType()),
    ("sls_quantity", IntegerType()),
    ("sls_price", IntegerType()),
)

ERP_CUST_AZ12 = _schema(
    ("cid", StringType()),
    ("bdate", DateType()),
    ("gen", StringType()),
)

ERP_LOC_A101 = _schema(
    ("cid", StringType()),
    ("cntry", StringType()),
)

ERP_PX_CAT_G1V2 = _schema(
    ("id", StringType()),
    ("cat", StringType()),
    ("subcat", StringType()),
    ("maintenance", StringType()),
)

LANDING_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# Bronze table name -> declared schema, in load order.
BRONZE_SCHEMAS: dict[str, StructType] = {
    "crm_sales_details": CRM_SALES_DETAILS,
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

# Feed name, as it appears in delivered file names, -> bronze table it loads.
FEED_TABLES: dict[str, str] = {
    "sales_details": "crm_sales_details",
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "CUST_AZ12": "erp_cust_az12",
    "LOC_A101": "erp_loc_a101",
    "PX_CAT_G1V2": "erp_px_cat_g1v2",
}
