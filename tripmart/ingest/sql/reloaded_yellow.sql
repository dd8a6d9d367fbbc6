-- uses: loaded_yellow_rows
SELECT *, false AS is_loaded
FROM yellow_trips ANTI JOIN loaded_yellow_rows USING (service_type, year, month)
UNION ALL BY NAME
SELECT *, true AS is_loaded, (year * 100 + month)::VARCHAR AS run_id
FROM loaded_yellow_rows
