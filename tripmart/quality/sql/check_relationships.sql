-- uses: silver_trips
SELECT column_name, orphan_value, service_type, year, month, vendor_id,
       pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, run_id
FROM (
    SELECT 'payment_type' AS column_name, payment_type AS orphan_value, *
    FROM silver_trips ANTI JOIN payment_codes USING (payment_type)
    UNION ALL
    SELECT 'ratecode_id', ratecode_id, *
    FROM silver_trips ANTI JOIN rate_codes USING (ratecode_id)
    UNION ALL
    SELECT 'pu_location_id', pu_location_id, *
    FROM silver_trips ANTI JOIN taxi_zones ON pu_location_id = locationid
    UNION ALL
    SELECT 'do_location_id', do_location_id, *
    FROM silver_trips ANTI JOIN taxi_zones ON do_location_id = locationid
)
WHERE orphan_value IS NOT NULL
