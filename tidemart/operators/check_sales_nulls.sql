-- Raw sales lines missing sales amount or price.
SELECT * FROM crm_sales_details WHERE sls_sales IS NULL OR sls_price IS NULL
