-- uses: load_audit, source_manifest
WITH months AS (
    SELECT service_type, status, has_parquet, make_date(year, month, 1) AS day,
           count(*) FILTER (status = 'OK') OVER (PARTITION BY service_type ORDER BY year, month)
               AS loaded_so_far
    FROM load_audit
    JOIN source_manifest USING (service_type, year, month)
)
SELECT service_type, min(day) AS first_month, max(day) AS last_month, count(*) AS months,
       count(*) FILTER (has_parquet) AS available_months
FROM months
WHERE status = 'MISSING'
GROUP BY service_type, loaded_so_far
