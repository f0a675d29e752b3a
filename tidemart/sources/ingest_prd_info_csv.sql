-- Typed rows of the good lines of the prd_info feed's files that have at most 10 bad lines.
SELECT file_name, line_no,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS prd_id,
    CASE WHEN f[2] <> '' THEN f[2] END AS prd_key,
    CASE WHEN f[3] <> '' THEN f[3] END AS prd_nm,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS prd_cost,
    CASE WHEN f[5] <> '' THEN f[5] END AS prd_line,
    CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[6], '%Y-%m-%d') AS TIMESTAMP) WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(f[6], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS prd_start_dt,
    CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[7], '%Y-%m-%d') AS TIMESTAMP) WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(f[7], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS prd_end_dt
FROM landing_classified l
WHERE feed = 'prd_info' AND reason IS NULL
  AND file_name NOT IN (SELECT file_name FROM landing_classified WHERE reason IS NOT NULL GROUP BY file_name HAVING count(*) > 10)
