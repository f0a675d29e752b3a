-- Cleansed product versions whose category id has no category row.
SELECT prd_id, cat_id, prd_key FROM silver_products p
WHERE p.cat_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_categories c WHERE c.id = p.cat_id)
