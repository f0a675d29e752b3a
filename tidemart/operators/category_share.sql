-- Category sales with overall total and percentage share.
WITH c AS (SELECT * FROM sales_by_category),
s AS (
    SELECT category, total_sales, sum(total_sales) OVER () AS overall_sales FROM c
),
t AS (
    SELECT category, total_sales, overall_sales,
        CASE WHEN overall_sales <> 0 THEN CAST(total_sales AS DOUBLE) * 100.0 / CAST(overall_sales AS DOUBLE) END AS share
    FROM s
)
SELECT category, total_sales, CAST(overall_sales AS BIGINT) AS overall_sales, share,
    coalesce(regexp_replace(CAST(round(CAST(share AS DECIMAL(38, 10)), 2) AS VARCHAR), '\.?0+$', ''), '') || '%' AS percentage_of_total
FROM t ORDER BY total_sales DESC NULLS LAST
