-- uses: reported_trips
-- Miles and minutes are whole hundred-millionths here, so that the speed is rounded exactly.
WITH sums AS (
    SELECT borough,
           if(hour(pickup_datetime) < 6 OR hour(pickup_datetime) > 21, 'night', 'day') AS band,
           sum((trip_distance * 1e8)::HUGEINT) AS miles,
           sum(trip_minutes) * 100000000 AS minutes
    FROM reported_trips
    LEFT JOIN dim_zone ON pu_zone_sk = zone_sk
    WHERE trip_minutes >= 1 AND trip_distance >= 0
    GROUP BY ALL
)
SELECT borough, band, ((12000 * miles + minutes) // (2 * minutes)) / 100 AS avg_mph FROM sums
