-- Yearly sales per product name.
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
    CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
