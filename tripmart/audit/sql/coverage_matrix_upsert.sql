-- uses: source_manifest
WITH findings AS (
    SELECT * REPLACE (has_parquet AND coalesce(content_length, 1) > 0 AS has_parquet)
    FROM source_manifest
    WHERE year >= 2019 AND checked_at IS NOT NULL
)
SELECT service_type, year, month,
       coalesce(f.url, s.url) AS url,
       coalesce(f.has_parquet, s.has_parquet) AS has_parquet,
       coalesce(f.http_status, s.http_status) AS http_status,
       coalesce(f.content_length, s.content_length) AS content_length,
       coalesce(f.checked_at, s.checked_at) AS checked_at
FROM findings f
FULL JOIN stored_coverage s USING (service_type, year, month)
