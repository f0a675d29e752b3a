-- Products per cost band, largest first.
SELECT cost_range, CAST(count(product_key) AS BIGINT) AS total_products
FROM product_cost_bands GROUP BY 1 ORDER BY 2 DESC
