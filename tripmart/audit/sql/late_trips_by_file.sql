-- uses: staged_trips
SELECT service_type, year, month,
       (year - year(pickup_datetime)) * 12 + month - month(pickup_datetime) AS months_late,
       count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY service_type, year, month) AS file_share
FROM staged_trips
GROUP BY service_type, year, month, months_late
