"""Customer and product reports and the dated sales bases they are built on.

Both reports aggregate the fact by its surrogate key first and only then join
the dimension's descriptive columns, so the join sees one row per customer or
product instead of one per sales line. This equals grouping the joined lines
by key and attributes, because the surrogate key is unique in its dimension.

Distinct orders are counted where all lines of an order lie in one partition of
bounded size. Counting them together with distinct products or customers in one
aggregation would hold several copies of every line of a task in memory.
The totals per customer and product that follow serve either report, or both at once.
One report alone keeps all lines of a key together, where its orders and its products or
customers are both counted; only a key with more lines than fit a task is spread by order.
"""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions import codes
from tidemart.functions.dates import months_between_calendar, years_between_calendar
from tidemart.functions.numbers import ratio_or
from tidemart.operators.joins import lookup_join
from tidemart.session import stored

# Sales lines that one task groups by order.
TASK_LINES = 250_000
# Sales lines of one customer or product that are kept together in one task.
KEY_LINES = 10_000


def dated_lines(fact: DataFrame) -> DataFrame:
    """Fact rows that have an order date."""
    return fact.where(F.col("order_date").isNotNull())


def keys_with_many_lines(fact: DataFrame, key: str) -> list[int | None]:
    """Each ``key``, NULL included, with more than ``KEY_LINES`` lines; there are at most 25 for every task."""
    return [row[0] for row in fact.groupBy(key).count().where(F.col("count") > KEY_LINES).select(key).collect()]


def dated_lines_by_order(fact: DataFrame, lines: int | None = None, key: str | None = None) -> DataFrame:
    """Dated lines with each order in one partition, and about ``TASK_LINES`` lines in a partition.

    ``lines`` is the rough number of rows of ``fact``, which is counted where it is not given.
    With ``key``, all lines of a key are in one partition and ``spread`` is NULL. A key with more
    than ``KEY_LINES`` lines has each of its orders in one partition, and their hash in ``spread``.
    """
    rows = fact.count() if lines is None else lines
    parts = max(fact.sparkSession.sparkContext.defaultParallelism, ceil(rows / TASK_LINES))
    if key is None:
        return dated_lines(fact).repartition(parts, "order_number")
    large = keys_with_many_lines(fact, key)
    if not large:
        return dated_lines(fact).repartition(parts, key).withColumn("spread", F.lit(None).cast("int"))
    is_large = (F.when(F.col(key).isNull(), F.lit(None in large))
                .otherwise(F.col(key).isin([k for k in large if k is not None])))
    spread = F.when(is_large, F.hash("order_number"))
    return dated_lines(fact).repartition(parts, key, spread).withColumn("spread", spread)


def mark_first(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: 1 on one row of each ``value`` of the same ``keys``, else 0; a NULL value has no such row."""
    place = F.row_number().over(Window.partitionBy(*keys, value).orderBy(value))
    return rows.withColumn(name, ((place == 1) & F.col(value).isNotNull()).cast("int"))


def mark_orders(rows: DataFrame, *keys: str, name: str = "new_order") -> DataFrame:
    """Add ``name``: 1 on one row of each order of the same ``keys``, else 0, so that its sum counts distinct orders."""
    return mark_first(rows, list(keys), "order_number", name)


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; a missing part reads as empty."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def age_at(birthdate: Column, as_of: dt.date) -> Column:
    """Year boundaries from birth to ``as_of``."""
    return years_between_calendar(birthdate, F.lit(as_of))


def age_group(age: Column) -> Column:
    """Age band label; an unknown age falls into the oldest band."""
    out = None
    for upper, label in codes.AGE_BANDS:
        out = (F.when(age < upper, F.lit(label)) if out is None
               else out.when(age < upper, F.lit(label)))
    return out.otherwise(F.lit(codes.OLDEST_AGE_BAND))


def customer_segment(lifespan: Column, spend: Column) -> Column:
    """VIP and Regular need a lifespan of 12 months; anything else, NULLs included, is New."""
    long_lived = lifespan >= F.lit(codes.SEGMENT_MIN_LIFESPAN)
    return (F.when(long_lived & (spend > F.lit(codes.SEGMENT_VIP_SPEND)), F.lit(codes.VIP_CUSTOMER))
            .when(long_lived & (spend <= F.lit(codes.SEGMENT_VIP_SPEND)), F.lit(codes.REGULAR_CUSTOMER))
            .otherwise(F.lit(codes.NEW_CUSTOMER)))


def product_segment(total_sales: Column) -> Column:
    """High above 50,000, Low at most 10,000, otherwise Mid-Range."""
    return (F.when(total_sales > F.lit(codes.PRODUCT_HIGH_SALES), F.lit(codes.HIGH_PERFORMER))
            .when(total_sales <= F.lit(codes.PRODUCT_LOW_SALES), F.lit(codes.LOW_PERFORMER))
            .otherwise(F.lit(codes.MID_RANGE)))


def sales_with_customers(fact: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Dated sales lines with customer number, full name and age."""
    lines = dated_lines(fact).select("order_number", "product_key", "order_date", "sales_amount",
                                     "quantity", "customer_key")
    attrs = customers.select(F.col("customer_key").alias("__ck"), "customer_number",
                             "first_name", "last_name", "birthdate")
    joined = lookup_join(lines, attrs, "customer_key", "__ck")
    return joined.select(
        "order_number", "product_key", "order_date", "sales_amount", "quantity", "customer_key",
        "customer_number",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        age_at(F.col("birthdate"), as_of).alias("customer_age"),
    )


def sales_with_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Dated sales lines with product name, category, subcategory and cost."""
    lines = dated_lines(fact).select("order_number", "order_date", "customer_key", "sales_amount",
                                     "quantity", "product_key")
    attrs = products.select(F.col("product_key").alias("__pk"), "product_name", "category",
                            "subcategory", "cost")
    return lookup_join(lines, attrs, "product_key", "__pk")


def line_totals() -> list[Column]:
    """Aggregates of sales lines: sales, quantity, first and last order date, and the sum and number of unit prices."""
    unit = F.when((F.col("quantity") != 0) & F.col("sales_amount").isNotNull(),
                  F.col("sales_amount").cast("double") / F.col("quantity").cast("double"))
    return [F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
            F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
            F.sum(unit).alias("prices"), F.count(unit).alias("priced")]


def merged_totals() -> list[Column]:
    """Aggregates that merge rows of ``line_totals``."""
    return [*(F.sum(c).alias(c) for c in ("total_sales", "total_quantity", "prices", "priced")),
            F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order")]


def key_totals(fact: DataFrame, key: str, other: str, others: str, lines: int | None = None) -> DataFrame:
    """Totals of the dated lines per ``key``: ``total_orders``, distinct ``other`` keys as ``others``, and ``line_totals``.

    A task that holds all lines of a key sends one row for it. Of a key that is spread by
    order, it sends one row per ``other`` key, since several tasks may meet the same one.
    """
    marked = mark_first(mark_orders(dated_lines_by_order(fact, lines, key), key, "spread"), [key, "spread"], other, "new_other")
    partial = marked.groupBy(key, F.when(F.col("spread").isNotNull(), F.col(other)).alias("met")).agg(
        F.sum("new_order").alias("orders"), F.sum("new_other").alias("others"), *line_totals())
    return partial.groupBy(key).agg(
        F.sum("orders").alias("total_orders"),
        F.sum(F.when(F.col("met").isNotNull(), 1).otherwise(F.col("others"))).alias(others), *merged_totals())


def pair_totals(fact: DataFrame, lines: int | None = None) -> DataFrame:
    """Totals of the dated lines per customer and product, each order counted once per customer and once per product."""
    marked = mark_orders(mark_orders(dated_lines_by_order(fact, lines), "customer_key", name="customer_orders"),
                         "product_key", name="product_orders")
    return marked.groupBy("customer_key", "product_key").agg(
        F.sum("customer_orders").alias("customer_orders"), F.sum("product_orders").alias("product_orders"), *line_totals())


def merged_pairs() -> list[Column]:
    """Aggregates that merge the rows of ``pair_totals`` of one customer or one product."""
    return [F.sum("customer_orders").alias("customer_orders"), F.sum("product_orders").alias("product_orders"),
            F.count("customer_key").alias("total_customers"), F.count("product_key").alias("total_products"), *merged_totals()]


def customer_and_product_totals(fact: DataFrame, lines: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Totals per customer and totals per product from one pass over ``fact``, stored for both reports."""
    keys = ["customer_key", "product_key"]
    totals = stored(pair_totals(fact, lines).groupingSets([[key] for key in keys], *keys)
                    .agg(F.grouping("product_key").alias("of_customer"), *merged_pairs()), "report-totals")
    return (totals.where("of_customer = 1").withColumnRenamed("customer_orders", "total_orders"),
            totals.where("of_customer = 0").withColumnRenamed("product_orders", "total_orders"))


def report_customers(fact: DataFrame, customers: DataFrame, as_of: dt.date, lines: int | None = None,
                     totals: DataFrame | None = None) -> DataFrame:
    """One row per customer with a dated sale (and one NULL-key row for lines without customer).

    ``lines`` is the rough number of rows of ``fact``, if known. ``totals`` are the matching ones
    of ``customer_and_product_totals``; without them they are computed from ``fact``.
    """
    per_key = key_totals(fact, "customer_key", "product_key", "total_products", lines) if totals is None else totals
    attrs = customers.select(F.col("customer_key").alias("__ck"), "customer_number",
                             "first_name", "last_name", "birthdate")
    j = lookup_join(per_key, attrs, "customer_key", "__ck")
    age = age_at(F.col("birthdate"), as_of)
    lifespan = months_between_calendar(F.col("first_order"), F.col("last_order"))
    out = j.select(
        "customer_key", "customer_number",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        age.alias("customer_age"),
        "last_order", "total_quantity", "total_products", "total_orders", "total_sales",
        lifespan.alias("lifespan"),
    )
    return out.select(
        "customer_key", "customer_number", "customer_name", "customer_age",
        age_group(F.col("customer_age")).alias("age_group"),
        customer_segment(F.col("lifespan"), F.col("total_sales")).alias("customer_type"),
        "last_order",
        months_between_calendar(F.col("last_order"), F.lit(as_of)).alias("recency"),
        "total_quantity", "total_products", "lifespan",
        ratio_or(F.col("total_sales"), F.col("total_orders"), F.lit(0).cast("bigint"))
        .cast("bigint").alias("average_order_value"),
        ratio_or(F.col("total_sales"), F.col("lifespan"), F.col("total_sales"))
        .cast("bigint").alias("average_monthly_spend"),
        "total_orders", "total_sales",
    )


def report_products(fact: DataFrame, products: DataFrame, as_of: dt.date, lines: int | None = None,
                    totals: DataFrame | None = None) -> DataFrame:
    """One row per product with a dated sale (and one NULL-key row for lines without product).

    ``lines`` is the rough number of rows of ``fact``, if known. ``totals`` are the matching ones
    of ``customer_and_product_totals``; without them they are computed from ``fact``.
    """
    per_key = key_totals(fact, "product_key", "customer_key", "total_customers", lines) if totals is None else totals
    attrs = products.select(F.col("product_key").alias("__pk"), "product_name", "category",
                            "subcategory", "cost")
    j = lookup_join(per_key, attrs, "product_key", "__pk")
    lifespan = months_between_calendar(F.col("first_order"), F.col("last_order"))
    j = j.withColumn("lifespan", lifespan).withColumnRenamed("last_order", "last_sale_date")
    return j.select(
        "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date",
        months_between_calendar(F.col("last_sale_date"), F.lit(as_of)).alias("recency_in_months"),
        product_segment(F.col("total_sales")).alias("product_segment"),
        "lifespan", "total_orders", "total_sales", "total_quantity", "total_customers",
        F.round(F.try_divide(F.col("prices"), F.col("priced")), 1).alias("average_selling_price"),
        ratio_or(F.col("total_sales"), F.col("total_orders"), F.lit(0).cast("bigint"))
        .cast("bigint").alias("average_order_revenue"),
        ratio_or(F.col("total_sales"), F.col("lifespan"), F.col("total_sales"))
        .cast("bigint").alias("average_monthly_revenue"),
    )
