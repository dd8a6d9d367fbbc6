-- uses: fact_rows
SELECT model, column_name, bad_value, count(*) AS n
FROM (
    SELECT 'fct_trips', 'service_type', service_type
    FROM fact_rows WHERE service_type NOT IN ('yellow', 'green')
    UNION ALL
    SELECT 'dim_payment_type', 'payment_type', payment_type::VARCHAR
    FROM payment_codes WHERE payment_type NOT BETWEEN 1 AND 6
    UNION ALL
    SELECT 'silver_trips', 'payment_type', payment_type::VARCHAR
    FROM silver_trips WHERE payment_type NOT BETWEEN 1 AND 6
    UNION ALL
    SELECT 'dim_ratecode', 'ratecode_id', ratecode_id::VARCHAR
    FROM rate_codes WHERE ratecode_id NOT BETWEEN 1 AND 6 AND ratecode_id <> 99
    UNION ALL
    SELECT 'silver_trips', 'ratecode_id', ratecode_id::VARCHAR
    FROM silver_trips WHERE ratecode_id NOT BETWEEN 1 AND 6 AND ratecode_id <> 99
) AS unlisted (model, column_name, bad_value)
GROUP BY ALL
