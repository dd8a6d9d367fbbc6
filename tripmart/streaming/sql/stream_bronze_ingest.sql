-- uses: conformed_yellow, conformed_green
SELECT service_type, file_name[-15:-12]::INTEGER AS year, file_name[-10:-9]::INTEGER AS month,
       count(*) AS row_count,
       count(*) - count(pickup) AS null_pickups,
       min(pickup) AS first_pickup,
       max(pickup) AS last_pickup,
       sum(try_cast(total_amount AS DECIMAL(28, 8)))::DOUBLE AS total_amount
FROM (
    SELECT 'yellow', file_name, tpep_pickup_datetime, total_amount FROM conformed_yellow
    UNION ALL
    SELECT 'green', file_name, lpep_pickup_datetime, total_amount FROM conformed_green
) AS landed (service_type, file_name, pickup, total_amount)
WHERE regexp_extract(file_name, '^(\w+)_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet$', 1) = service_type
GROUP BY ALL
