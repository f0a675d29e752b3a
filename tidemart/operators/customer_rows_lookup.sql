-- Every raw CRM row of customer 11000.
SELECT * FROM crm_cust_info WHERE cst_id = 11000
