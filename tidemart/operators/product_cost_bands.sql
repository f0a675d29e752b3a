-- Cost band of every product of the dimension.
SELECT product_key, product_name, cost,
    CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
         WHEN cost BETWEEN 501 AND 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range
FROM dim_products
