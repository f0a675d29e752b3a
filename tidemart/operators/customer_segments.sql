-- Segment per customer key.
SELECT customer_key, total_spending, lifespan,
    CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP Customer'
         WHEN lifespan >= 12 AND total_spending <= 5000 THEN 'Regular Customer'
         ELSE 'New Customer' END AS customer_segment
FROM customer_spending
