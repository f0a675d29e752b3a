-- ERP demographics born by the reporting date, prefix stripped and gender decoded.
SELECT
    CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
    bdate,
    CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
         WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
FROM erp_cust_az12
WHERE bdate <= DATE '2002-01-01'
