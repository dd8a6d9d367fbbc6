-- uses: fact_rows
WITH changes AS (
    SELECT service_type,
           unnest([pickup_datetime, dropoff_datetime, dropoff_datetime::DATE::TIMESTAMP])
               AS instant,
           unnest([1, -1, 0]) AS change
    FROM fact_rows
    WHERE trip_minutes BETWEEN 1 AND 239
),
levels AS (
    SELECT service_type, instant::DATE AS trip_date,
           (sum(sum(change)) OVER (PARTITION BY service_type ORDER BY instant))::BIGINT
               AS peak_trips,
           instant AS peak_at
    FROM changes
    GROUP BY service_type, instant
)
SELECT DISTINCT ON (service_type, trip_date) *
FROM levels
WHERE peak_trips > 0
ORDER BY peak_trips DESC, peak_at
