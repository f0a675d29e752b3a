"""tidemart: a sales warehouse and analytics library built on Spark DataFrames.

Six CRM and ERP feeds are loaded into a bronze layer, cleansed into a silver
layer and integrated into a gold star schema (customers, products, sales),
on top of which the library offers customer and product reports, sales
trends, running totals, year-over-year comparisons, category shares,
segmentation and data-quality checks.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's native column expressions, so Catalyst can push filters and
projections into the scans and plan the shuffles.
"""

__version__ = "0.1.0"
