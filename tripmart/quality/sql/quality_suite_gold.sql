-- uses: check_accepted_values, negative_tip_rows
WITH trip_keys AS (
    SELECT (service_type, vendor_id, pickup_datetime, dropoff_datetime, pu_zone_sk, do_zone_sk,
            payment_type_sk, ratecode_sk, trip_distance, total_amount)::VARCHAR AS trip_sk
    FROM fact_rows
),
results (model, column_name, check_name, failures) AS (
    SELECT 'fct_trips', 'tip_amount', 'accepted_range', count(*) FROM negative_tip_rows
    UNION ALL
    SELECT model, column_name, 'accepted_values', count(bad_value)
    FROM (
        VALUES ('dim_payment_type', 'payment_type'), ('dim_ratecode', 'ratecode_id'),
               ('fct_trips', 'service_type')
    ) AS tested (model, column_name)
    LEFT JOIN check_accepted_values USING (model, column_name)
    GROUP BY model, column_name
    UNION ALL
    SELECT 'dim_zone', 'zone_sk', 'not_null', count(*)
    FROM dim_zone WHERE zone_sk IS NULL
    UNION ALL
    SELECT 'dim_zone', 'zone_sk', 'unique', count(zone_sk)
    FROM (SELECT zone_sk FROM dim_zone GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_zone', 'zone_id', 'not_null', count(*)
    FROM dim_zone WHERE zone_id IS NULL
    UNION ALL
    SELECT 'dim_payment_type', 'payment_type_sk', 'not_null', count(*)
    FROM payment_codes WHERE payment_type_sk IS NULL
    UNION ALL
    SELECT 'dim_payment_type', 'payment_type_sk', 'unique', count(payment_type_sk)
    FROM (SELECT payment_type_sk FROM payment_codes GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_payment_type', 'payment_type', 'not_null', count(*)
    FROM payment_codes WHERE payment_type IS NULL
    UNION ALL
    SELECT 'dim_ratecode', 'ratecode_sk', 'not_null', count(*)
    FROM rate_codes WHERE ratecode_sk IS NULL
    UNION ALL
    SELECT 'dim_ratecode', 'ratecode_sk', 'unique', count(ratecode_sk)
    FROM (SELECT ratecode_sk FROM rate_codes GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_ratecode', 'ratecode_id', 'not_null', count(*)
    FROM rate_codes WHERE ratecode_id IS NULL
    UNION ALL
    SELECT 'fct_trips', 'trip_sk', 'not_null', count(*)
    FROM trip_keys WHERE trip_sk IS NULL
    UNION ALL
    SELECT 'fct_trips', 'trip_sk', 'unique', count(trip_sk)
    FROM (SELECT trip_sk FROM trip_keys GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_trips', 'pu_zone_sk', 'relationships', count(pu_zone_sk)
    FROM fact_rows WHERE pu_zone_sk NOT IN (SELECT zone_sk FROM dim_zone)
    UNION ALL
    SELECT 'fct_trips', 'do_zone_sk', 'relationships', count(do_zone_sk)
    FROM fact_rows WHERE do_zone_sk NOT IN (SELECT zone_sk FROM dim_zone)
    UNION ALL
    SELECT 'fct_trips', 'payment_type_sk', 'relationships', count(payment_type_sk)
    FROM fact_rows WHERE payment_type_sk NOT IN (SELECT payment_type_sk FROM payment_codes)
    UNION ALL
    SELECT 'fct_trips', 'ratecode_sk', 'relationships', count(ratecode_sk)
    FROM fact_rows WHERE ratecode_sk NOT IN (SELECT ratecode_sk FROM rate_codes)
)
SELECT *, if(failures = 0, 'pass', 'error') AS status FROM results
