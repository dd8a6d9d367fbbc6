SELECT service_type, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
       service_type || '_tripdata_' || strftime(day, '%Y-%m') || '.parquet' AS file_name
FROM (
    SELECT unnest(['yellow', 'green']) AS service_type, day
    FROM generate_series(DATE '2015-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS months (day)
)
