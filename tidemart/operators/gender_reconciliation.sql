-- Distinct CRM, ERP and merged gender combinations.
SELECT DISTINCT cst_gndr, gen, gender FROM customer_joined ORDER BY cst_gndr NULLS FIRST, gen NULLS FIRST
