-- uses: fact_rows, dedup_lookup
WITH rebuilt AS (
    SELECT DISTINCT service_type, vendor_id, pickup_datetime, dropoff_datetime, start, goal,
           payment.code AS payment_code, rate.code AS rate_code,
           trip_distance_clean, total_amount_clean
    FROM silver_trips
    LEFT JOIN (SELECT DISTINCT locationid AS start FROM taxi_zones) ON pu_location_id = start
    LEFT JOIN (SELECT DISTINCT locationid AS goal FROM taxi_zones) ON do_location_id = goal
    LEFT JOIN (FROM dedup_lookup WHERE code_set = 'payment') payment ON payment_type = payment.code
    LEFT JOIN (FROM dedup_lookup WHERE code_set = 'rate') rate ON ratecode_id = rate.code
),
listed AS (
    SELECT code_set, code, md5(code::VARCHAR) AS code_sk, description FROM dedup_lookup
    UNION ALL
    SELECT unnest(['payment', 'rate']), NULL, NULL, NULL
)
SELECT *,
       (SELECT count(*) FROM fact_rows
        WHERE code_sk IS NOT DISTINCT FROM if(code_set = 'rate', ratecode_sk, payment_type_sk)
       ) AS trips_before,
       (SELECT count(*) FROM rebuilt
        WHERE code IS NOT DISTINCT FROM if(code_set = 'rate', rate_code, payment_code)
       ) AS trips_after,
       (SELECT count(*) FROM silver_trips
        WHERE code = if(code_set = 'rate', ratecode_id, payment_type) AND description IS NOT NULL
       ) AS labelled_rows
FROM listed
