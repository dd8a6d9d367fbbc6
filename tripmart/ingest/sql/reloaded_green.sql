-- uses: loaded_green_rows
SELECT *, false AS is_loaded
FROM green_trips ANTI JOIN loaded_green_rows USING (service_type, year, month)
UNION ALL BY NAME
SELECT *, true AS is_loaded, (year * 100 + month)::VARCHAR AS run_id
FROM loaded_green_rows
