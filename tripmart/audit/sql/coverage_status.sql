-- uses: source_manifest, bronze_counts
WITH both_sides AS (
    SELECT year, month, service_type, has_parquet,
           CASE WHEN notes LIKE 'error%' THEN 'error'
                WHEN NOT has_parquet THEN 'missing'
                WHEN row_count IS NULL THEN 'pending'
                ELSE 'ok'
           END AS load_status,
           coalesce(row_count, 0) AS row_count,
           notes,
           '2025-10-01T00:00:00Z' AS updated_at,
           true AS is_new
    FROM source_manifest
    LEFT JOIN bronze_counts USING (service_type, year, month)
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_no), false AS is_new
    FROM stored_status
    WHERE line_no IN (SELECT max(line_no) FROM stored_status GROUP BY service_type, year, month)
)
SELECT DISTINCT ON (service_type, year, month) * EXCLUDE (is_new)
FROM both_sides
ORDER BY updated_at DESC NULLS LAST, is_new DESC
