-- uses: staged_trips
WITH listed AS (SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL)
SELECT *
FROM (
    SELECT service_type, year, month, vendor_id, pickup_datetime, dropoff_datetime,
           pu_location_id, do_location_id, trip_distance, total_amount, tip_amount, run_id,
           concat_ws(',',
               if(pickup_datetime BETWEEN TIMESTAMP '2009-01-01' AND TIMESTAMP '2025-12-31',
                  NULL, 'pickup'),
               if(dropoff_datetime IS NULL, 'dropoff', NULL),
               if(trip_distance < 0, 'distance', NULL),
               if(total_amount < -50, 'total', NULL),
               if(tip_amount < 0, 'tip', NULL),
               if(pu_location_id IS NOT NULL AND pu_location_id NOT IN (FROM listed)
                  OR do_location_id IS NOT NULL AND do_location_id NOT IN (FROM listed),
                  'zone', NULL)
           ) AS reasons
    FROM staged_trips
)
WHERE reasons <> ''
