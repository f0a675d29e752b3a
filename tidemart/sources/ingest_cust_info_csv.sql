-- Typed rows of the good lines of the cust_info feed's files that have at most 10 bad lines.
SELECT file_name, line_no,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS cst_id,
    CASE WHEN f[2] <> '' THEN f[2] END AS cst_key,
    CASE WHEN f[3] <> '' THEN f[3] END AS cst_firstname,
    CASE WHEN f[4] <> '' THEN f[4] END AS cst_lastname,
    CASE WHEN f[5] <> '' THEN f[5] END AS cst_marital_status,
    CASE WHEN f[6] <> '' THEN f[6] END AS cst_gndr,
    CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[7], '%Y-%m-%d') AS DATE) END AS cst_create_date
FROM landing_classified l
WHERE feed = 'cust_info' AND reason IS NULL
  AND file_name NOT IN (SELECT file_name FROM landing_classified WHERE reason IS NOT NULL GROUP BY file_name HAVING count(*) > 10)
