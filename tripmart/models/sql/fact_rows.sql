-- uses: silver_trips, dim_zone
-- The fact without trip_sk, which is a Spark hash that DuckDB cannot compute.
SELECT DISTINCT ON (service_type, vendor_id, pickup_datetime, dropoff_datetime, pu_zone_sk,
                    do_zone_sk, payment_type_sk, ratecode_sk, trip_distance, total_amount)
       * EXCLUDE (ingest_ts, run_id)
FROM (
    SELECT (SELECT min(zone_sk) FROM dim_zone WHERE zone_id = t.pu_location_id) AS pu_zone_sk,
           (SELECT min(zone_sk) FROM dim_zone WHERE zone_id = t.do_location_id) AS do_zone_sk,
           (SELECT payment_type_sk FROM payment_codes WHERE payment_type = t.payment_type)
               AS payment_type_sk,
           (SELECT ratecode_sk FROM rate_codes WHERE ratecode_id = t.ratecode_id) AS ratecode_sk,
           vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
           trip_distance_clean AS trip_distance, total_amount_clean AS total_amount,
           tip_amount, trip_minutes, service_type, year, month, ingest_ts, run_id
    FROM silver_trips t
)
ORDER BY ingest_ts DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC,
         tip_amount DESC NULLS LAST, passenger_count DESC NULLS LAST
