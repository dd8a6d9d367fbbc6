-- uses: fact_rows
SELECT service_type, vendor_id, pickup_datetime, dropoff_datetime, pu_zone_sk, do_zone_sk,
       payment_type_sk, ratecode_sk, trip_distance, total_amount, trip_minutes,
       quantile_cont(trip_minutes, 0.25) OVER route AS q1,
       quantile_cont(trip_minutes, 0.75) OVER route AS q3
FROM fact_rows
WHERE pu_zone_sk IS NOT NULL AND do_zone_sk IS NOT NULL AND trip_minutes BETWEEN 1 AND 239
WINDOW route AS (PARTITION BY pu_zone_sk, do_zone_sk)
QUALIFY count(*) OVER route >= 10
    AND trip_minutes NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
