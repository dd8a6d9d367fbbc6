-- uses: load_audit
SELECT service_type, year, month,
       'https://trips.example/trip-data/' || file_name AS url,
       status = 'OK' AS has_parquet,
       if(status = 'OK', 200, NULL) AS http_status,
       NULL::BIGINT AS content_length,
       TIMESTAMP '2025-10-01' AS checked_at,
       'from_raw' AS notes
FROM load_audit
JOIN backfill_months USING (service_type, year, month)
