-- uses: check_not_null, check_relationships
WITH results (model, column_name, check_name, failures) AS (
    SELECT 'silver_trips', name, 'not_null',
           (SELECT count(*) FROM check_not_null WHERE column_name = name)
    FROM unnest(['pickup_datetime', 'dropoff_datetime', 'passenger_count',
                 'trip_distance_clean', 'total_amount_clean']) AS tested (name)
    UNION ALL
    SELECT 'silver_trips', name, 'relationships',
           (SELECT count(*) FROM check_relationships WHERE column_name = name)
    FROM unnest(['payment_type', 'ratecode_id', 'pu_location_id', 'do_location_id'])
        AS tested (name)
    UNION ALL
    SELECT 'payment_type_lookup', 'payment_type', 'not_null', count(*)
    FROM payment_codes WHERE payment_type IS NULL
    UNION ALL
    SELECT 'payment_type_lookup', 'payment_type', 'unique', count(payment_type)
    FROM (SELECT payment_type FROM payment_codes GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'ratecode_lookup', 'ratecode_id', 'not_null', count(*)
    FROM rate_codes WHERE ratecode_id IS NULL
    UNION ALL
    SELECT 'ratecode_lookup', 'ratecode_id', 'unique', count(ratecode_id)
    FROM (SELECT ratecode_id FROM rate_codes GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, if(failures = 0, 'pass', 'error') AS status FROM results
