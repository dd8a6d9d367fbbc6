SELECT 'yellow' AS service_type, year, month, ingest_ts, tpep_pickup_datetime AS pickup
FROM yellow_trips
UNION ALL
SELECT 'green', year, month, ingest_ts, lpep_pickup_datetime
FROM green_trips
