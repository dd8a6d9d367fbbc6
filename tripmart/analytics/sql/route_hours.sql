-- uses: staged_trips
-- The exact figures that approx_frequent_routes estimates.
SELECT pu_location_id, do_location_id, hour(pickup_datetime) AS hh, count(*) AS trips
FROM staged_trips
WHERE pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY ALL
