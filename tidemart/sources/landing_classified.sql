-- Data lines of the delivered CSV files with the reason each bad line is rejected (NULL when good).
WITH lines AS (
    SELECT file_name, line_no, line, regexp_extract(file_name, '([^/]*)_[0-9]{8}_[^/]*$', 1) AS feed,
        string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM landing_lines WHERE line_no > 1
)
SELECT file_name, line_no, feed, line, f,
    CASE feed
        WHEN 'sales_details' THEN CASE WHEN len(f) <> 9 THEN 'field_count' WHEN NOT ((f[3] = '' OR (CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS BIGINT) END) IS NOT NULL) AND (f[4] = '' OR (CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS INTEGER) END) IS NOT NULL) AND (f[5] = '' OR (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN try_cast(f[5] AS INTEGER) END) IS NOT NULL) AND (f[6] = '' OR (CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN try_cast(f[6] AS INTEGER) END) IS NOT NULL) AND (f[7] = '' OR (CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN try_cast(f[7] AS INTEGER) END) IS NOT NULL) AND (f[8] = '' OR (CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN try_cast(f[8] AS INTEGER) END) IS NOT NULL) AND (f[9] = '' OR (CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN try_cast(f[9] AS INTEGER) END) IS NOT NULL)) THEN 'conversion' END
        WHEN 'cust_info' THEN CASE WHEN len(f) <> 7 THEN 'field_count' WHEN NOT ((f[1] = '' OR (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END) IS NOT NULL) AND (f[7] = '' OR (CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[7], '%Y-%m-%d') AS DATE) END) IS NOT NULL)) THEN 'conversion' END
        WHEN 'prd_info' THEN CASE WHEN len(f) <> 7 THEN 'field_count' WHEN NOT ((f[1] = '' OR (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END) IS NOT NULL) AND (f[4] = '' OR (CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS INTEGER) END) IS NOT NULL) AND (f[6] = '' OR (CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[6], '%Y-%m-%d') AS TIMESTAMP) WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(f[6], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) IS NOT NULL) AND (f[7] = '' OR (CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[7], '%Y-%m-%d') AS TIMESTAMP) WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(f[7], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) IS NOT NULL)) THEN 'conversion' END
        WHEN 'CUST_AZ12' THEN CASE WHEN len(f) <> 3 THEN 'field_count' WHEN NOT ((f[2] = '' OR (CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END) IS NOT NULL)) THEN 'conversion' END
        WHEN 'LOC_A101' THEN CASE WHEN len(f) <> 2 THEN 'field_count' WHEN NOT (TRUE) THEN 'conversion' END
        WHEN 'PX_CAT_G1V2' THEN CASE WHEN len(f) <> 4 THEN 'field_count' WHEN NOT (TRUE) THEN 'conversion' END
        ELSE 'unknown_feed' END AS reason
FROM lines
