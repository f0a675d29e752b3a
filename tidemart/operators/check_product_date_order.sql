-- Raw product versions ending before they start.
SELECT * FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
