-- uses: reported_trips
SELECT strftime(pickup_datetime, '%w')::INTEGER AS dow,
       hour(pickup_datetime)::INTEGER AS hh,
       count(*) AS trips
FROM reported_trips
GROUP BY ALL
