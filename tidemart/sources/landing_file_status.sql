-- Per delivered file: feed, data lines, bad lines, loaded rows and status.
WITH files AS (SELECT DISTINCT file_name FROM landing_lines),
counts AS (
    SELECT file_name, count(*) AS data_lines, count(reason) AS bad_lines FROM landing_classified GROUP BY file_name
)
SELECT f.file_name, regexp_extract(f.file_name, '([^/]*)_[0-9]{8}_[^/]*$', 1) AS feed,
    CAST(coalesce(c.data_lines, 0) AS BIGINT) AS data_lines, CAST(coalesce(c.bad_lines, 0) AS BIGINT) AS bad_lines,
    CAST(CASE WHEN coalesce(c.bad_lines, 0) <= 10 THEN coalesce(c.data_lines, 0) - coalesce(c.bad_lines, 0) ELSE 0 END AS BIGINT) AS loaded_rows,
    CASE WHEN coalesce(c.bad_lines, 0) <= 10 THEN 'loaded' ELSE 'failed' END AS status
FROM files f LEFT JOIN counts c ON f.file_name = c.file_name
