-- uses: zoned_trips, load_zones_csv
WITH taxi_zones AS (SELECT * FROM load_zones_csv)
SELECT pu_zone_id AS zone_id,
       count(*) FILTER (NOT is_rebuilt) AS trips_before,
       count(*) FILTER (is_rebuilt) AS trips_after
FROM (
    SELECT pu_zone_id, false AS is_rebuilt FROM zoned_trips
    UNION ALL
    SELECT pu_zone_id, true FROM (${zoned_trips})
)
GROUP BY ALL
