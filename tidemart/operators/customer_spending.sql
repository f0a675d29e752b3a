-- Spending, first and last order and lifespan per customer key over all lines.
SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_spending, min(order_date) AS first_order,
    max(order_date) AS last_order, CAST(date_diff('month', min(order_date), max(order_date)) AS INTEGER) AS lifespan
FROM fact_sales GROUP BY customer_key
