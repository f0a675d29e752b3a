-- Raw product versions with a missing or negative cost.
SELECT * FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0
