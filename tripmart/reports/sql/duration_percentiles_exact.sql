-- uses: zone_minutes
SELECT pu_location_id,
       quantile_cont(trip_minutes, 0.5) AS p50_minutes,
       round(quantile_cont(trip_minutes, 0.9), 9) AS p90_minutes,
       count(*) AS trips
FROM zone_minutes
GROUP BY ALL
