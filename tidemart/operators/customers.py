"""Customer analytics: spending, lifespan and segments over all sales lines.

These read the fact only: its customer key already identifies the customer,
so joining the dimension just to read the key back would add a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.dates import months_between_calendar
from tidemart.operators.reports import customer_segment
from tidemart.operators.joins import lookup_join
from tidemart.operators.reports import dated_lines, dated_lines_by_order, mark_orders


def customer_spending(fact: DataFrame) -> DataFrame:
    """Total spending, first and last order and lifespan in months per customer key, undated lines included."""
    per_key = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("total_spending"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return per_key.withColumn("lifespan", months_between_calendar(F.col("first_order"), F.col("last_order")))


def customer_segments(fact: DataFrame) -> DataFrame:
    """VIP, Regular or New per customer key from lifespan and spending."""
    return customer_spending(fact).select(
        "customer_key", "total_spending", "lifespan",
        customer_segment(F.col("lifespan"), F.col("total_spending")).alias("customer_segment"))


def customer_segment_counts(fact: DataFrame) -> DataFrame:
    """Customers per segment, largest first; the NULL-key row is not counted."""
    return (customer_segments(fact).groupBy("customer_segment")
            .agg(F.count("customer_key").alias("total_customers"))
            .orderBy(F.col("total_customers").desc()))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """How many customers of each month of first order came back in each later month, and what they spent.

    Lines without a date or a customer are left out. They are summed per customer and month
    first, so the window over a customer sees at most one row a month.
    """
    month = F.trunc("order_date", "month")
    monthly = (dated_lines(fact).where(F.col("customer_key").isNotNull())
               .groupBy("customer_key", month.alias("month")).agg(F.sum("sales_amount").alias("sales")))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    counts = (placed.groupBy("cohort_month", months_between_calendar(F.col("cohort_month"), F.col("month")).alias("months_since"))
              .agg(F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales")))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "total_sales")


def customer_country_sales(fact: DataFrame, customers: DataFrame, lines: int | None = None) -> DataFrame:
    """Sales, customers and orders per customer country over dated lines; no country is a NULL row.

    Lines are first summed per customer and order, so that only those sums meet the
    dimension; an order with lines in two countries counts in both. ``lines`` is the
    rough number of rows of ``fact``, if known.
    """
    per_order = (dated_lines_by_order(fact, lines).groupBy("customer_key", "order_number")
                 .agg(F.sum("sales_amount").alias("sales")))
    countries = customers.select(F.col("customer_key").alias("__ck"), "country")
    per_customer = (mark_orders(lookup_join(per_order, countries, "customer_key", "__ck"), "country")
                    .groupBy("country", "customer_key")
                    .agg(F.sum("sales").alias("sales"), F.sum("new_order").alias("orders")))
    return per_customer.groupBy("country").agg(
        F.sum("sales").alias("total_sales"), F.count("customer_key").alias("total_customers"),
        F.sum("orders").alias("total_orders"))
