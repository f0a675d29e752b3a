-- Every bad data line with its reason and whether its file failed.
WITH bad AS (SELECT file_name, line_no, feed, line, reason FROM landing_classified WHERE reason IS NOT NULL),
failed AS (SELECT file_name FROM bad GROUP BY file_name HAVING count(*) > 10)
SELECT b.file_name, b.line_no, b.feed, b.line, b.reason, b.file_name IN (SELECT file_name FROM failed) AS file_failed
FROM bad b
