-- uses: staged_trips
SELECT date_trunc('hour', pickup_datetime) AS hour_start, pu_location_id,
       count(*) FILTER (service_type = 'yellow') AS yellow_count,
       count(*) FILTER (service_type = 'green') AS green_count
FROM (
    SELECT DISTINCT service_type, vendor_id, pickup_datetime, dropoff_datetime,
                    pu_location_id, do_location_id
    FROM staged_trips
    WHERE pickup_datetime BETWEEN TIMESTAMP '2009-01-01' AND TIMESTAMP '2025-12-31'
)
GROUP BY ALL
