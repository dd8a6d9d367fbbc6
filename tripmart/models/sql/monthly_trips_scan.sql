-- uses: pickup_range_rows
SELECT year, month, service_type, count(*) AS trips FROM pickup_range_rows GROUP BY ALL
