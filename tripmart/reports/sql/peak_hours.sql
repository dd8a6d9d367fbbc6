-- uses: trips_by_dow_hour
SELECT hh, sum(trips)::BIGINT AS trips
FROM trips_by_dow_hour
GROUP BY hh
ORDER BY 2 DESC, hh
LIMIT 10
