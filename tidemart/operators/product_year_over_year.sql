-- Yearly product sales against the average and the previous year with sales.
WITH v AS (SELECT * FROM product_sales_vs_average),
l AS (
    SELECT *, lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS previous_year_sales FROM v
)
SELECT order_year, product_name, current_sales, average_sales, sales_difference, average_change,
    CAST(previous_year_sales AS BIGINT) AS previous_year_sales,
    CAST(current_sales - previous_year_sales AS BIGINT) AS difference_per_year,
    CASE WHEN current_sales - previous_year_sales > 0 THEN 'Increasing'
         WHEN current_sales - previous_year_sales < 0 THEN 'Decreasing' ELSE 'No Change' END AS previous_year_change
FROM l ORDER BY product_name NULLS FIRST, order_year
