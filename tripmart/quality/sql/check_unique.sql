-- uses: staged_trips
SELECT service_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       payment_type, ratecode_id, trip_distance, total_amount,
       count(*) AS n, count(DISTINCT run_id) AS runs, count(DISTINCT (year, month)) AS files
FROM staged_trips
GROUP BY ALL
HAVING count(*) > 1
