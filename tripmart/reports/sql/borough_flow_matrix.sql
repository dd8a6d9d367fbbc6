-- uses: zoned_trips
SELECT year(pickup_datetime)::INTEGER AS pickup_year, pu_borough, do_borough,
       count(*) AS trips,
       sum(total_amount::DECIMAL(28, 8))::DOUBLE AS revenue_usd,
       avg(trip_minutes) FILTER (trip_minutes BETWEEN 1 AND 239) AS avg_minutes,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_year, pu_borough) AS origin_share
FROM zoned_trips
GROUP BY pickup_year, pu_borough, do_borough
