-- Yearly sales and prices with running totals and a running mean of yearly means.
WITH y AS (
    SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date, sum(sales_amount) AS total_sales,
        sum(price) // NULLIF(count(price), 0) AS average_price
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_date, CAST(total_sales AS BIGINT) AS total_sales, CAST(average_price AS BIGINT) AS average_price,
    CAST(sum(total_sales) OVER w AS BIGINT) AS running_total_sales,
    CAST(sum(average_price) OVER w // NULLIF(count(average_price) OVER w, 0) AS BIGINT) AS running_average_price
FROM y
WINDOW w AS (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY order_date
