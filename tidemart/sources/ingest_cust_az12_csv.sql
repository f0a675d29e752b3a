-- Typed rows of the good lines of the CUST_AZ12 feed's files that have at most 10 bad lines.
SELECT file_name, line_no,
    CASE WHEN f[1] <> '' THEN f[1] END AS cid,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END AS bdate,
    CASE WHEN f[3] <> '' THEN f[3] END AS gen
FROM landing_classified l
WHERE feed = 'CUST_AZ12' AND reason IS NULL
  AND file_name NOT IN (SELECT file_name FROM landing_classified WHERE reason IS NOT NULL GROUP BY file_name HAVING count(*) > 10)
