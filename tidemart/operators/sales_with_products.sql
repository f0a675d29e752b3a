-- Dated sales lines with product name, category, subcategory and cost.
SELECT f.order_number, f.order_date, f.customer_key, f.sales_amount, f.quantity, f.product_key,
    p.product_name, p.category, p.subcategory, p.cost
FROM fact_sales f
LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE f.order_date IS NOT NULL
