-- uses: silver_trips
SELECT *
FROM (
    SELECT unnest([
               if(pickup_datetime IS NULL, 'pickup_datetime', NULL),
               if(dropoff_datetime IS NULL, 'dropoff_datetime', NULL),
               if(passenger_count IS NULL, 'passenger_count', NULL),
               if(trip_distance_clean IS NULL, 'trip_distance_clean', NULL),
               if(total_amount_clean IS NULL, 'total_amount_clean', NULL)
           ]) AS column_name,
           service_type, year, month, vendor_id, pickup_datetime, dropoff_datetime,
           pu_location_id, do_location_id, run_id
    FROM silver_trips
)
WHERE column_name IS NOT NULL
