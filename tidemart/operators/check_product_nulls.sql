-- Raw product versions missing cost, line or end date.
SELECT * FROM crm_prd_info WHERE prd_cost IS NULL OR prd_line IS NULL OR prd_end_dt IS NULL
