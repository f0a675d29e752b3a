-- Product numbers with more than one current row after the category join.
SELECT p.prd_key AS product_number, CAST(count(*) AS BIGINT) AS row_count
FROM silver_products p LEFT JOIN silver_categories c ON p.cat_id = c.id
WHERE p.prd_end_dt IS NULL
GROUP BY p.prd_key HAVING count(*) > 1
