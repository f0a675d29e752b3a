-- Distinct raw ERP gender values.
SELECT DISTINCT gen FROM erp_cust_az12
