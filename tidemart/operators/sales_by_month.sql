-- Monthly measures by first day of the month.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
    CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
