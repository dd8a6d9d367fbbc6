-- uses: zoned_trips
WITH months AS (
    SELECT pu_zone_id AS zone_id, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           count(*) AS trips
    FROM zoned_trips
    WHERE pu_zone_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       coalesce(earlier.trips, 0) AS trips_year_before,
       100 * (m.trips - earlier.trips) / earlier.trips AS change_pct
FROM months m
LEFT JOIN months earlier
    ON earlier.zone_id = m.zone_id AND earlier.pickup_month + INTERVAL 1 YEAR = m.pickup_month
