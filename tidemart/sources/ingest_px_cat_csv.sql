-- Typed rows of the good lines of the PX_CAT_G1V2 feed's files that have at most 10 bad lines.
SELECT file_name, line_no,
    CASE WHEN f[1] <> '' THEN f[1] END AS id,
    CASE WHEN f[2] <> '' THEN f[2] END AS cat,
    CASE WHEN f[3] <> '' THEN f[3] END AS subcat,
    CASE WHEN f[4] <> '' THEN f[4] END AS maintenance
FROM landing_classified l
WHERE feed = 'PX_CAT_G1V2' AND reason IS NULL
  AND file_name NOT IN (SELECT file_name FROM landing_classified WHERE reason IS NOT NULL GROUP BY file_name HAVING count(*) > 10)
