-- Raw product versions whose name has leading or trailing spaces.
SELECT * FROM crm_prd_info WHERE prd_nm IS NOT NULL AND prd_nm <> trim(prd_nm, ' ')
