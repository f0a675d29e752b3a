-- Raw sales lines whose order number has leading or trailing spaces.
SELECT * FROM crm_sales_details WHERE sls_ord_num <> trim(sls_ord_num, ' ')
