-- uses: staged_trips
WITH calendar AS (
    SELECT service_type, year, month,
           unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT DISTINCT service_type, year, month, make_date(year, month, 1) AS first_day
        FROM staged_trips
        WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
    )
),
daily AS (
    SELECT service_type, year, month, count(pickup_datetime) AS pickups,
           avg(count(pickup_datetime)) OVER (PARTITION BY service_type, year, month) AS mean
    FROM calendar
    LEFT JOIN (SELECT *, pickup_datetime::DATE AS day FROM staged_trips)
        USING (service_type, year, month, day)
    GROUP BY service_type, year, month, day
)
SELECT service_type, year, month,
       sum(pickups)::BIGINT AS trips,
       count(*)::INTEGER AS days,
       (count(*) FILTER (pickups = 0))::INTEGER AS empty_days,
       (count(*) FILTER (pickups > 0 AND pickups < mean / 4))::INTEGER AS thin_days
FROM daily
GROUP BY ALL
