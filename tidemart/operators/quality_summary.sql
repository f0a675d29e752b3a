-- Failed-row count of every row-returning check.
SELECT check_name, CAST(failed_rows AS BIGINT) AS failed_rows, failed_rows = 0 AS passed FROM (
    SELECT 'check_customer_keys' AS check_name, (SELECT count(*) FROM check_customer_keys) AS failed_rows
    UNION ALL SELECT 'check_product_keys', (SELECT count(*) FROM check_product_keys)
    UNION ALL SELECT 'check_product_nulls', (SELECT count(*) FROM check_product_nulls)
    UNION ALL SELECT 'check_sales_nulls', (SELECT count(*) FROM check_sales_nulls)
    UNION ALL SELECT 'check_whitespace_names', (SELECT count(*) FROM check_whitespace_names)
    UNION ALL SELECT 'check_whitespace_products', (SELECT count(*) FROM check_whitespace_products)
    UNION ALL SELECT 'check_whitespace_orders', (SELECT count(*) FROM check_whitespace_orders)
    UNION ALL SELECT 'check_product_cost', (SELECT count(*) FROM check_product_cost)
    UNION ALL SELECT 'check_product_date_order', (SELECT count(*) FROM check_product_date_order)
    UNION ALL SELECT 'check_sales_int_dates', (SELECT count(*) FROM check_sales_int_dates)
    UNION ALL SELECT 'check_birthdate_range', (SELECT count(*) FROM check_birthdate_range)
    UNION ALL SELECT 'check_customer_join_fanout', (SELECT count(*) FROM check_customer_join_fanout)
    UNION ALL SELECT 'check_single_current_product', (SELECT count(*) FROM check_single_current_product)
    UNION ALL SELECT 'check_fact_orphan_customers', (SELECT count(*) FROM check_fact_orphan_customers)
    UNION ALL SELECT 'check_fact_orphan_products', (SELECT count(*) FROM check_fact_orphan_products)
    UNION ALL SELECT 'products_missing_category', (SELECT count(*) FROM products_missing_category)
) c
