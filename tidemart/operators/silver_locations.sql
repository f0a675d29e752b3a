-- ERP locations with hyphen-free ids and normalised countries.
SELECT
    replace(cid, '-', '') AS cid,
    CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
         WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
         WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
         ELSE trim(cntry, ' ') END AS cntry
FROM erp_loc_a101
