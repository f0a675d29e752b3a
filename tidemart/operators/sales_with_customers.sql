-- Dated sales lines with customer number, full name and age.
SELECT f.order_number, f.product_key, f.order_date, f.sales_amount, f.quantity, f.customer_key,
    c.customer_number,
    concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name,
    CAST(2002 - year(c.birthdate) AS INTEGER) AS customer_age
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.order_date IS NOT NULL
