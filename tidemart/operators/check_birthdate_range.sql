-- Raw birth dates before 1924 or after the reporting date.
SELECT cid, bdate, gen FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2002-01-01'
