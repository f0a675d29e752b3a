-- Fact rows linking to no customer.
SELECT f.* FROM fact_sales f
WHERE f.customer_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
