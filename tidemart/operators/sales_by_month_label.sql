-- Monthly measures keyed by a yyyy-Mon label, sorted as text.
SELECT strftime(order_date, '%Y-%b') AS order_date,
    CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
    CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
