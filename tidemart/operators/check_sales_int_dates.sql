-- Raw yyyymmdd sales dates that are not real dates, one row per line and column.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, date_column, raw_value FROM (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'sls_order_dt' AS date_column, sls_order_dt AS raw_value FROM crm_sales_details
    UNION ALL
    SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
    UNION ALL
    SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'sls_due_dt', sls_due_dt FROM crm_sales_details
) u
WHERE raw_value IS NOT NULL
  AND (raw_value NOT BETWEEN 10000000 AND 99999999
       OR try_strptime(CAST(raw_value AS VARCHAR), '%Y%m%d') IS NULL)
