-- Cleansed product versions whose number occurs in the sales lines.
SELECT prd_id, cat_id, prd_key, prd_nm FROM silver_products p
WHERE EXISTS (SELECT 1 FROM silver_sales s WHERE s.sls_prd_key = p.prd_key)
