-- uses: source_manifest
-- What a load stamps on the rows of each available file, except for its random run_id.
SELECT string_split(url, '/')[-1] AS file_name, '2025-10-01 00:00:00' AS ingest_ts,
       year, month, service_type, url AS source_url
FROM source_manifest
WHERE has_parquet
