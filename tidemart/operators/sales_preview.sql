-- First 1,000 cleansed sales lines in total order, ranked.
SELECT CAST(row_number() OVER (ORDER BY sls_ord_num NULLS FIRST, sls_prd_key NULLS FIRST, sls_cust_id NULLS FIRST,
        sls_order_dt NULLS FIRST, sls_ship_dt NULLS FIRST, sls_due_dt NULLS FIRST, sls_sales NULLS FIRST,
        sls_quantity NULLS FIRST, sls_price NULLS FIRST) AS INTEGER) AS rank, *
FROM silver_sales
ORDER BY rank
LIMIT 1000
