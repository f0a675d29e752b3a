-- Typed rows of the good lines of the LOC_A101 feed's files that have at most 10 bad lines.
SELECT file_name, line_no,
    CASE WHEN f[1] <> '' THEN f[1] END AS cid,
    CASE WHEN f[2] <> '' THEN f[2] END AS cntry
FROM landing_classified l
WHERE feed = 'LOC_A101' AND reason IS NULL
  AND file_name NOT IN (SELECT file_name FROM landing_classified WHERE reason IS NOT NULL GROUP BY file_name HAVING count(*) > 10)
