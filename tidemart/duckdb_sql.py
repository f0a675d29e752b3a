"""DuckDB SQL that states what each query returns, for testing the Spark jobs.

Each ``.sql`` file beside the operator or source module that implements a
query is a single statement over the raw tables (registered as views under
their own names) and over other queries' results referred to by name. This
module inlines those named results as common table expressions, producing one
self-contained statement per query. The SQL is a test oracle only; the
library never runs it.
"""

from __future__ import annotations

from importlib import resources

# Named intermediate results each statement reads besides the raw tables.
DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "customer_joined": ("silver_customers", "silver_demographics", "silver_locations"),
    "dim_customers": ("customer_joined",),
    "dim_products": ("silver_products", "silver_categories"),
    "fact_sales": ("silver_sales", "dim_products", "dim_customers"),
    "sales_with_customers": ("fact_sales", "dim_customers"),
    "sales_with_products": ("fact_sales", "dim_products"),
    "sales_by_year_month": ("fact_sales",),
    "sales_by_month": ("fact_sales",),
    "sales_by_month_label": ("fact_sales",),
    "yearly_sales_and_price": ("fact_sales",),
    "running_sales": ("fact_sales",),
    "running_sales_by_year": ("fact_sales",),
    "running_average_price": ("fact_sales",),
    "monthly_customers_exact": ("fact_sales",),
    "yearly_product_sales": ("fact_sales", "dim_products"),
    "product_sales_vs_average": ("yearly_product_sales",),
    "product_year_over_year": ("product_sales_vs_average",),
    "sales_by_category": ("fact_sales", "dim_products"),
    "category_share": ("sales_by_category",),
    "product_cost_bands": ("dim_products",),
    "cost_band_counts": ("product_cost_bands",),
    "customer_spending": ("fact_sales",),
    "customer_segments": ("customer_spending",),
    "customer_segment_counts": ("customer_segments",),
    "check_customer_join_fanout": ("customer_joined",),
    "check_single_current_product": ("silver_products", "silver_categories"),
    "check_fact_orphan_customers": ("fact_sales", "dim_customers"),
    "check_fact_orphan_products": ("fact_sales", "dim_products"),
    "distinct_dim_genders": ("customer_joined",),
    "gender_reconciliation": ("customer_joined",),
    "products_with_sales": ("silver_products", "silver_sales"),
    "products_missing_category": ("silver_products", "silver_categories"),
    "sales_preview": ("silver_sales",),
    "quality_summary": (
        "check_customer_keys", "check_product_keys", "check_product_nulls", "check_sales_nulls",
        "check_whitespace_names", "check_whitespace_products", "check_whitespace_orders",
        "check_product_cost", "check_product_date_order", "check_sales_int_dates", "check_birthdate_range",
        "check_customer_join_fanout", "check_single_current_product", "check_fact_orphan_customers",
        "check_fact_orphan_products", "products_missing_category"),
    "ingest_sales_details_csv": ("landing_classified",),
    "ingest_cust_info_csv": ("landing_classified",),
    "ingest_prd_info_csv": ("landing_classified",),
    "ingest_cust_az12_csv": ("landing_classified",),
    "ingest_loc_a101_csv": ("landing_classified",),
    "ingest_px_cat_csv": ("landing_classified",),
    "landing_file_status": ("landing_classified",),
    "rejected_landing_lines": ("landing_classified",),
}

# Queries whose result the SQL states exactly.
ORACLE_QUERIES = (
    "ingest_sales_details_csv", "ingest_cust_info_csv", "ingest_prd_info_csv", "ingest_cust_az12_csv",
    "ingest_loc_a101_csv", "ingest_px_cat_csv", "landing_file_status", "rejected_landing_lines",
    "silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations",
    "silver_categories", "customer_version_ranks", "customer_rows_lookup", "sales_preview",
    "dim_customers", "dim_products", "fact_sales",
    "sales_with_customers", "sales_with_products", "sales_by_year_month", "sales_by_month",
    "sales_by_month_label", "yearly_sales_and_price", "running_sales", "running_sales_by_year",
    "running_average_price", "yearly_product_sales", "product_sales_vs_average", "product_year_over_year",
    "sales_by_category", "category_share", "product_cost_bands", "cost_band_counts", "customer_spending",
    "customer_segments", "customer_segment_counts", "check_customer_keys", "check_product_keys",
    "check_product_nulls", "check_sales_nulls", "check_whitespace_names", "check_whitespace_products",
    "check_whitespace_orders", "check_product_cost", "check_product_date_order", "check_sales_int_dates",
    "check_birthdate_range", "check_customer_join_fanout", "check_single_current_product",
    "check_fact_orphan_customers", "check_fact_orphan_products", "distinct_raw_genders",
    "distinct_category_ids", "distinct_dim_genders", "gender_reconciliation", "products_with_sales",
    "products_missing_category", "quality_summary",
)

_PACKAGES = ("tidemart.operators", "tidemart.sources")


def statement(name: str) -> str:
    """The SQL of one named result, without its leading comment lines."""
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            text = f.read_text()
            body = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
            return "\n".join(body).strip().rstrip(";")
    raise KeyError(name)


def _closure(name: str, seen: list[str]) -> None:
    for dep in DEPENDS_ON.get(name, ()):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


def compose(name: str) -> str:
    """One self-contained statement for ``name`` with every dependency inlined as a CTE."""
    deps: list[str] = []
    _closure(name, deps)
    main = statement(name)
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{statement(d)}\n)" for d in deps)
    if main[:4].upper() == "WITH":
        return f"WITH {ctes},\n{main[4:].lstrip()}"
    return f"WITH {ctes}\n{main}"


def oracle_queries() -> dict[str, str]:
    return {name: compose(name) for name in ORACLE_QUERIES}
