-- Product versions with split key, filled cost, decoded line and end dates from the next version.
SELECT
    prd_id,
    replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
    substr(prd_key, 7) AS prd_key,
    prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line, ' ')) WHEN 'R' THEN 'Road' WHEN 'M' THEN 'Mountain' WHEN 'S' THEN 'Other Sales'
        WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
    CAST(prd_start_dt AS DATE) AS prd_start_dt,
    CAST(CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE)
        - INTERVAL 1 DAY AS DATE) AS prd_end_dt
FROM crm_prd_info
