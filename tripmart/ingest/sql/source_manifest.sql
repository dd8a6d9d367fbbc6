-- uses: backfill_months
WITH latest AS (
    SELECT DISTINCT ON (service_type, year, month) *
    FROM (SELECT * REPLACE (lower(trim(service_type, ' ')) AS service_type) FROM file_probes)
    ORDER BY checked_at DESC, probe_id DESC
)
SELECT service_type, year, month,
       'https://trips.example/trip-data/' || file_name AS url,
       coalesce(http_status = 200, false) AS has_parquet,
       http_status,
       try_cast(regexp_extract(content_length, '^\s*[+-]?\d+\s*$') AS BIGINT) AS content_length,
       checked_at,
       CASE WHEN probe_id IS NULL OR http_status IN (403, 404) THEN 'missing'
            WHEN http_status IS NULL THEN concat('error:', error_type)
            WHEN http_status <> 200 THEN 'unexpected_status_' || http_status
       END AS notes
FROM backfill_months
LEFT JOIN latest USING (service_type, year, month)
