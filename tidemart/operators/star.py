"""Gold star schema: customer and product dimensions and the sales fact.

The dimensions are numbered with gap-free surrogate keys; the fact swaps the
natural keys of each sales line for those surrogate keys. Keys are valid for
one load only, so a fact must be built from the dimensions published with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.cleanse import prefer
from tidemart.operators.joins import lookup_join
from tidemart.operators.keys import surrogate_keys

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name", "last_name",
                        "country", "marital_status", "gender", "birthdate", "created_date"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_number", "product_name", "category_id",
                       "category", "subcategory", "maintenance", "cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "ship_date", "due_date",
                "sales_amount", "quantity", "price"]


def enriched_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers left-joined to ERP demographics and locations on ``cst_key = cid``.

    Keeps every joined row, so repeated ERP ids multiply a customer; the ERP
    columns are ``gen``, ``bdate`` and ``cntry`` (NULL where nothing matched).
    """
    demo = demographics.select(F.col("cid").alias("__demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("__loc_cid"), "cntry")
    with_demo = lookup_join(customers, demo, "cst_key", "__demo_cid")
    return lookup_join(with_demo, loc, "cst_key", "__loc_cid")


def unnumbered_dim_customers(customers: DataFrame, demographics: DataFrame,
                             locations: DataFrame) -> DataFrame:
    """Customer dimension rows before numbering."""
    return enriched_customers(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("created_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers with birth date, country and merged gender, keyed 1..N by id, country, birthdate, gender."""
    rows = unnumbered_dim_customers(customers, demographics, locations)
    order = [F.col(c).asc_nulls_first() for c in ("customer_id", "country", "birthdate", "gender")]
    return surrogate_keys(rows, order, "customer_key").select(*DIM_CUSTOMER_COLUMNS)


def current_versions(df: DataFrame, end: str = "prd_end_dt") -> DataFrame:
    """Versions that have no end date, i.e. are current."""
    return df.where(F.col(end).isNull())


def current_product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no end date) with their category attributes, before numbering."""
    current = current_versions(products)
    cats = categories.select(F.col("id").alias("__cat_id"), "cat", "subcat", "maintenance")
    joined = lookup_join(current, cats, "cat_id", "__cat_id")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products with category attributes, keyed 1..N by start date, product number and id."""
    rows = current_product_rows(products, categories)
    order = [F.col(c).asc_nulls_first() for c in ("start_date", "product_number", "product_id")]
    return surrogate_keys(rows, order, "product_key").select(*DIM_PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with natural keys swapped for surrogate keys.

    Unmatched lines keep NULL keys; a line matching two dimension rows appears
    twice. Only the two key columns of each dimension take part in the joins.
    """
    prod_keys = products.select("product_number", "product_key")
    cust_keys = customers.select("customer_id", "customer_key")
    with_prod = lookup_join(sales, prod_keys, "sls_prd_key", "product_number")
    with_cust = lookup_join(with_prod, cust_keys, "sls_cust_id", "customer_id")
    return with_cust.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
