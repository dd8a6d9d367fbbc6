-- uses: check_not_null
WITH months AS (
    SELECT service_type, year, month, count(*) AS row_count,
           unnest(['dropoff_datetime', 'passenger_count', 'trip_distance_clean',
                   'total_amount_clean']) AS column_name
    FROM silver_trips
    GROUP BY service_type, year, month
)
SELECT service_type, year, month, column_name, row_count,
       count(failing.year) AS failures,
       failures / row_count AS failure_share,
       CASE WHEN failures * 2 >= row_count THEN 'error'
            WHEN failures * 5 >= row_count THEN 'warn'
            ELSE 'pass'
       END AS status
FROM months
LEFT JOIN check_not_null failing USING (service_type, year, month, column_name)
GROUP BY service_type, year, month, column_name, row_count
