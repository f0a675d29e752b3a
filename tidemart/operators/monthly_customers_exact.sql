-- Monthly sales and quantity with the exact distinct customer count, which the estimate approximates.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    CAST(count(DISTINCT customer_key) AS BIGINT) AS approx_customers
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
