-- Typed rows of the good lines of the sales_details feed's files that have at most 10 bad lines.
SELECT file_name, line_no,
    CASE WHEN f[1] <> '' THEN f[1] END AS sls_ord_num,
    CASE WHEN f[2] <> '' THEN f[2] END AS sls_prd_key,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS sls_cust_id,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS sls_order_dt,
    CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS sls_ship_dt,
    CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN try_cast(f[6] AS INTEGER) END AS sls_due_dt,
    CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN try_cast(f[7] AS INTEGER) END AS sls_sales,
    CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN try_cast(f[8] AS INTEGER) END AS sls_quantity,
    CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN try_cast(f[9] AS INTEGER) END AS sls_price
FROM landing_classified l
WHERE feed = 'sales_details' AND reason IS NULL
  AND file_name NOT IN (SELECT file_name FROM landing_classified WHERE reason IS NOT NULL GROUP BY file_name HAVING count(*) > 10)
