-- uses: zoned_trips
WITH pickups AS (
    SELECT pu_zone_id AS zone_id, pickup_datetime::DATE AS pickup_date, 1 AS trip
    FROM zoned_trips
    WHERE pu_zone_id IS NOT NULL AND year(pickup_datetime) = 2019
),
calendar AS (
    SELECT zone_id, DATE '2019-01-01' + unnest(range(365))::INTEGER AS pickup_date
    FROM (SELECT DISTINCT zone_id FROM pickups)
),
series AS (
    SELECT zone_id, pickup_date, count(trip) AS trips
    FROM calendar
    LEFT JOIN pickups USING (zone_id, pickup_date)
    GROUP BY ALL
)
SELECT *,
       if(pickup_date >= DATE '2019-01-07', avg(trips) OVER (days ROWS 6 PRECEDING), NULL)
           AS avg_7d,
       (sum(trips) OVER days)::BIGINT AS trips_to_date
FROM series
WINDOW days AS (PARTITION BY zone_id ORDER BY pickup_date)
