-- uses: reported_trips
SELECT zone_id AS pu_location_id, trip_minutes
FROM reported_trips
LEFT JOIN dim_zone ON pu_zone_sk = zone_sk
WHERE trip_minutes BETWEEN 1 AND 239
