-- CRM customer ids that repeat or are NULL.
SELECT cst_id, CAST(count(*) AS BIGINT) AS row_count FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
