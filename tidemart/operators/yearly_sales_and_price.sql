-- Yearly sales and truncated mean unit price.
SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date,
    CAST(sum(sales_amount) AS BIGINT) AS total_sales,
    CAST(sum(price) // NULLIF(count(price), 0) AS BIGINT) AS average_price
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
