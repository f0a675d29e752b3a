-- Sales lines with parsed dates and repaired amounts and prices.
SELECT
    sls_ord_num,
    sls_prd_key,
    sls_cust_id,
    CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
        THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
    CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
        THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
    CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
        THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
    CAST(CASE
        WHEN sls_sales IS NULL OR sls_sales <= 0
             OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL
                 AND sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)))
        THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
        ELSE sls_sales END AS INTEGER) AS sls_sales,
    sls_quantity,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
        THEN CAST(CAST(sls_sales AS BIGINT) // NULLIF(CAST(sls_quantity AS BIGINT), 0) AS INTEGER)
        ELSE sls_price END AS sls_price
FROM crm_sales_details
