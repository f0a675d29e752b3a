-- Product dimension: current versions with categories, numbered by start date, number and id.
SELECT
    CAST(row_number() OVER (ORDER BY p.prd_start_dt ASC NULLS FIRST, p.prd_key ASC NULLS FIRST,
                                     p.prd_id ASC NULLS FIRST) AS BIGINT) AS product_key,
    p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
    c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
    p.prd_start_dt AS start_date
FROM silver_products p
LEFT JOIN silver_categories c ON p.cat_id = c.id
WHERE p.prd_end_dt IS NULL
