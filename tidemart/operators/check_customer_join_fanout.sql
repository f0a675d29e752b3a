-- Customers occurring on more than one row after the ERP joins.
SELECT cst_id, CAST(count(*) AS BIGINT) AS row_count FROM customer_joined GROUP BY cst_id HAVING count(*) > 1
