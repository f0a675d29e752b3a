"""Sales trends over time: monthly and yearly totals and running totals.

Every trend aggregates the dated fact lines first; windows then run over the
aggregated rows only (one per month or year), so the unpartitioned running
windows see a few hundred rows however large the fact is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.numbers import truncated_mean
from tidemart.operators.reports import dated_lines



def _month():
    return F.trunc(F.col("order_date"), "month")


def _year():
    return F.trunc(F.col("order_date"), "year")


def _monthly_measures(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per ``__month``, its first day.

    Customer keys have no gaps, so a month's customers are counted exactly in bitmaps, one for
    each 32,768 keys. Every task fills its own and only these are shuffled, not a row for each
    month and customer.
    """
    customer = F.col("customer_key")
    parts = (dated_lines(fact).groupBy(_month().alias("__month"), F.bitmap_bucket_number(customer).alias("__bucket"))
             .agg(F.sum("sales_amount").alias("__sales"), F.sum("quantity").alias("__quantity"),
                  F.bitmap_construct_agg(F.bitmap_bit_position(customer)).alias("__customers")))
    return parts.groupBy("__month").agg(F.sum("__sales").alias("total_sales"),
                                        F.sum(F.bitmap_count("__customers")).alias("total_customers"),
                                        F.sum("__quantity").alias("total_quantity"))


def sales_by_year_month(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per calendar year and month number, in time order."""
    return (_monthly_measures(fact)
            .select(F.year("__month").cast("int").alias("order_year"), F.month("__month").cast("int").alias("order_month"),
                    "total_sales", "total_customers", "total_quantity")
            .orderBy("order_year", "order_month"))


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per first day of the month, in time order."""
    return _monthly_measures(fact).withColumnRenamed("__month", "order_month").orderBy("order_month")


def sales_by_month_label(fact: DataFrame) -> DataFrame:
    """The monthly measures keyed by a label such as ``1999-Mar``, sorted as text.

    Months and labels correspond one to one, so the lines are grouped by month
    and only the aggregated rows are formatted.
    """
    return (_monthly_measures(fact)
            .select(F.date_format("__month", "yyyy-MMM").alias("order_date"),
                           "total_sales", "total_customers", "total_quantity")
            .orderBy("order_date"))


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Total sales per first day of the month (column ``order_date``)."""
    return dated_lines(fact).groupBy(_month().alias("order_date")).agg(F.sum("sales_amount").alias("total_sales"))


def yearly_sales_and_price(fact: DataFrame) -> DataFrame:
    """Total sales and the truncated unweighted mean unit price per year (January 1)."""
    return (dated_lines(fact).groupBy(_year().alias("order_date"))
            .agg(F.sum("sales_amount").alias("total_sales"),
                 truncated_mean(F.sum("price"), F.count("price")).cast("bigint").alias("average_price"))
            .orderBy("order_date"))


def running_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales with an all-time running total."""
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly_sales(fact)
            .withColumn("running_total_sales", F.sum("total_sales").over(w))
            .orderBy("order_date"))


def running_sales_by_year(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total that restarts each calendar year."""
    w = (Window.partitionBy(F.year("order_date")).orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly_sales(fact)
            .withColumn("running_total_sales", F.sum("total_sales").over(w))
            .orderBy("order_date"))


def running_average_price(fact: DataFrame) -> DataFrame:
    """Yearly sales and average price with running total sales and a running mean of the yearly means."""
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (yearly_sales_and_price(fact)
            .withColumn("running_total_sales", F.sum("total_sales").over(w))
            .withColumn("running_average_price",
                        truncated_mean(F.sum("average_price").over(w), F.count("average_price").over(w))
                        .cast("bigint"))
            .orderBy("order_date"))


def monthly_customers_approx(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Monthly sales and quantity with a HyperLogLog++ estimate of distinct customers.

    The sketch is merged map-side, so a month's distinct count never needs all
    of that month's customer keys in one task. A relative standard deviation of
    1% keeps estimates within a few percent.
    """
    return (dated_lines(fact).groupBy(_month().alias("order_month"))
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.sum("quantity").alias("total_quantity"),
                 F.approx_count_distinct("customer_key", relative_sd).cast("bigint").alias("approx_customers"))
            .orderBy("order_month"))
