-- uses: conformed_green, available_lineage
SELECT * EXCLUDE (file_name)
FROM conformed_green
JOIN available_lineage USING (file_name)
WHERE service_type = 'green'
