-- Silver customers with every matching demographics and location row.
SELECT c.*, d.bdate, d.gen, l.cntry,
    CASE WHEN c.cst_gndr IS NOT NULL AND c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender
FROM silver_customers c
LEFT JOIN silver_demographics d ON c.cst_key = d.cid
LEFT JOIN silver_locations l ON c.cst_key = l.cid
