-- Customers per segment, largest first.
SELECT customer_segment, CAST(count(customer_key) AS BIGINT) AS total_customers
FROM customer_segments GROUP BY 1 ORDER BY 2 DESC
