-- uses: silver_trips
SELECT year, month, service_type,
       count(*) AS trips,
       count(*) FILTER (trip_distance < 0 OR total_amount < -50) AS discarded,
       100 * discarded / trips AS discarded_pct
FROM silver_trips
GROUP BY year, month, service_type
