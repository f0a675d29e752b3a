-- Total sales per category over all lines.
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1
