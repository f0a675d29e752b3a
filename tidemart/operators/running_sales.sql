-- Monthly sales with an all-time running total.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, sum(sales_amount) AS total_sales
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_date, CAST(total_sales AS BIGINT) AS total_sales,
    CAST(sum(total_sales) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_sales
FROM m ORDER BY order_date
