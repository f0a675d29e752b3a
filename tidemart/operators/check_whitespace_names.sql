-- Raw customers whose first name has leading or trailing spaces.
SELECT * FROM crm_cust_info WHERE cst_firstname IS NOT NULL AND cst_firstname <> trim(cst_firstname, ' ')
