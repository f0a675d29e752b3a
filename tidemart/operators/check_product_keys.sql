-- CRM product row ids that repeat or are NULL.
SELECT prd_id, CAST(count(*) AS BIGINT) AS row_count FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
