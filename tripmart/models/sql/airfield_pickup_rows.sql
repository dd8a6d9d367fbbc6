-- uses: pickup_range_rows
SELECT *
FROM pickup_range_rows
WHERE pu_zone_sk IN (
    SELECT md5(locationid::VARCHAR) FROM taxi_zones WHERE service_zone = 'Airfield'
)
