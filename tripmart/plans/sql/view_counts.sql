-- uses: silver_trips
SELECT 'stg_' || service_type AS model, service_type, year, month, count(*) AS row_count
FROM staged_trips GROUP BY ALL
UNION ALL
SELECT 'silver_trips', service_type, year, month, count(*) FROM silver_trips GROUP BY ALL
