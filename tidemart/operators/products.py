"""Product analytics: yearly sales per product, comparisons, category shares and cost bands.

The per-line work is an aggregation by surrogate key; product names and
categories are joined onto the aggregated rows, never onto the sales lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions import codes
from tidemart.functions.numbers import percent_label, truncated_mean
from tidemart.operators.joins import lookup_join
from tidemart.operators.reports import dated_lines


def yearly_product_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per year and product name; products sharing a name merge, unknown products form a NULL name."""
    per_key = (dated_lines(fact)
               .groupBy(F.year("order_date").cast("int").alias("order_year"), "product_key")
               .agg(F.sum("sales_amount").alias("current_sales")))
    names = products.select(F.col("product_key").alias("__pk"), "product_name")
    named = lookup_join(per_key, names, "product_key", "__pk")
    return named.groupBy("order_year", "product_name").agg(F.sum("current_sales").alias("current_sales"))


def _versus(value: Column, labels: tuple[str, str, str]) -> Column:
    above, below, level = labels
    return (F.when(value > 0, F.lit(above)).when(value < 0, F.lit(below)).otherwise(F.lit(level)))


def _versus_average(fact: DataFrame, products: DataFrame) -> DataFrame:
    by_name = Window.partitionBy("product_name")
    avg = truncated_mean(F.sum("current_sales").over(by_name), F.count("current_sales").over(by_name))
    return (yearly_product_sales(fact, products)
           .withColumn("average_sales", avg.cast("bigint"))
           .withColumn("sales_difference", F.col("current_sales") - F.col("average_sales"))
           .withColumn("average_change", _versus(F.col("sales_difference"),
                                                 (codes.ABOVE_AVERAGE, codes.BELOW_AVERAGE, codes.AVERAGE))))


def product_sales_vs_average(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly product sales against the product's truncated mean yearly sales."""
    return _versus_average(fact, products).orderBy("product_name", "order_year")


def product_year_over_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The comparison with the average plus the change from the product's previous year with sales."""
    by_year = Window.partitionBy("product_name").orderBy("order_year")
    base = _versus_average(fact, products)
    out = (base
           .withColumn("previous_year_sales", F.lag("current_sales").over(by_year))
           .withColumn("difference_per_year", F.col("current_sales") - F.col("previous_year_sales"))
           .withColumn("previous_year_change", _versus(F.col("difference_per_year"),
                                                       (codes.INCREASING, codes.DECREASING, codes.NO_CHANGE))))
    return out.select("order_year", "product_name", "current_sales", "average_sales", "sales_difference",
                      "average_change", "previous_year_sales", "difference_per_year",
                      "previous_year_change").orderBy("product_name", "order_year")


def sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total sales per category over all lines, undated ones included; no category is a NULL row."""
    per_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("total_sales"))
    cats = products.select(F.col("product_key").alias("__pk"), "category")
    return (lookup_join(per_key, cats, "product_key", "__pk")
            .groupBy("category").agg(F.sum("total_sales").alias("total_sales")))


def category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales, the overall total and its percentage share, largest first.

    The overall total is a window over the per-category rows, which number as
    many as there are categories.
    """
    everything = Window.partitionBy()
    share = F.try_divide(F.col("total_sales").cast("double") * F.lit(100.0),
                         F.col("overall_sales").cast("double"))
    return (sales_by_category(fact, products)
            .withColumn("overall_sales", F.sum("total_sales").over(everything))
            .withColumn("share", share)
            .withColumn("percentage_of_total", percent_label(F.col("share")))
            .orderBy(F.col("total_sales").desc_nulls_last()))


def cost_band(cost: Column) -> Column:
    """Cost band, first match wins; NULL cost falls into the top band."""
    out = F.when(cost < F.lit(100), F.lit(codes.COST_BELOW_100))
    for upper, label in codes.COST_BANDS:
        out = out.when(cost <= F.lit(upper), F.lit(label))
    return out.otherwise(F.lit(codes.COST_ABOVE_1000))


def product_cost_bands(products: DataFrame) -> DataFrame:
    """Every product of the dimension with its cost band."""
    return products.select("product_key", "product_name", "cost", cost_band(F.col("cost")).alias("cost_range"))


def cost_band_counts(products: DataFrame) -> DataFrame:
    """Number of products per cost band, largest band first."""
    return (product_cost_bands(products).groupBy("cost_range")
            .agg(F.count("product_key").alias("total_products"))
            .orderBy(F.col("total_products").desc()))


def monthly_category_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales and quantity per product category over dated lines, in time order; no category is a NULL row."""
    month = F.trunc(F.col("order_date"), "month").alias("order_month")
    per_key = dated_lines(fact).groupBy(month, "product_key").agg(
        F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"))
    categories = products.select(F.col("product_key").alias("__pk"), "category")
    return (lookup_join(per_key, categories, "product_key", "__pk").groupBy("order_month", "category")
            .agg(F.sum("total_sales").alias("total_sales"), F.sum("total_quantity").alias("total_quantity"))
            .orderBy("order_month", "category"))


def product_gross_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per product number, each silver sales line costed as of its order date.

    The cost is that of the latest version that had started, a version without start being the
    earliest; of versions that start together the highest ``prd_id`` counts. Lines without such a
    version, amount or quantity are only counted. Lines are summed per product and day before they
    meet the versions, so a product on many lines is no burden to the join.
    """
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = (sales.where(F.col("sls_order_dt").isNotNull())
             .groupBy(F.col("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day"))
             .agg(F.sum(F.when(whole, F.col("sls_sales"))).alias("sales"),
                  F.sum(F.when(whole, F.col("sls_quantity"))).alias("quantity"),
                  F.count(F.when(whole, 1)).alias("whole"), F.count("*").alias("lines")))
    starts = (products.groupBy("prd_key", F.coalesce("prd_start_dt", F.lit("0001-01-01").cast("date")).alias("start"))
              .agg(F.max(F.struct("prd_id", "prd_cost")).alias("version")))
    following = F.lead("start").over(Window.partitionBy("prd_key").orderBy("start"))
    versions = starts.select("prd_key", "start", F.col("version.prd_cost").alias("cost"), following.alias("next_start"))
    valid = ((F.col("product_number") == F.col("prd_key")) & (F.col("day") >= F.col("start"))
             & (F.col("next_start").isNull() | (F.col("day") < F.col("next_start"))))
    costed = F.col("cost").isNotNull()
    totals = daily.join(versions, valid, "left").groupBy("product_number").agg(
        F.coalesce(F.sum(F.when(costed, F.col("sales"))), F.lit(0)).alias("total_sales"),
        F.coalesce(F.sum(F.when(costed, F.col("quantity") * F.col("cost"))), F.lit(0)).alias("total_cost"),
        F.sum(F.col("lines") - F.when(costed, F.col("whole")).otherwise(0)).alias("uncosted_lines"))
    margin = F.col("total_sales") - F.col("total_cost")
    return totals.select(
        "product_number", "total_sales", "total_cost", margin.alias("gross_margin"),
        F.when(F.col("total_sales") != 0, margin / F.col("total_sales")).alias("margin_share"), "uncosted_lines")
