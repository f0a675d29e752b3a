-- Customer dimension numbered by id, country, birthdate and gender.
SELECT
    CAST(row_number() OVER (ORDER BY cst_id ASC NULLS FIRST, cntry ASC NULLS FIRST, bdate ASC NULLS FIRST,
                                     gender ASC NULLS FIRST) AS BIGINT) AS customer_key,
    cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name,
    cntry AS country, cst_marital_status AS marital_status, gender, bdate AS birthdate, cst_create_date AS created_date
FROM customer_joined
