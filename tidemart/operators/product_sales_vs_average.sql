-- Yearly product sales against the product's truncated mean.
WITH y AS (
    SELECT order_year, product_name, current_sales,
        sum(current_sales) OVER (PARTITION BY product_name) // NULLIF(count(current_sales) OVER (PARTITION BY product_name), 0) AS average_sales
    FROM yearly_product_sales
)
SELECT order_year, product_name, current_sales, CAST(average_sales AS BIGINT) AS average_sales,
    CAST(current_sales - average_sales AS BIGINT) AS sales_difference,
    CASE WHEN current_sales - average_sales > 0 THEN 'Above Average'
         WHEN current_sales - average_sales < 0 THEN 'Below Average' ELSE 'Average' END AS average_change
FROM y ORDER BY product_name NULLS FIRST, order_year
