-- uses: conformed_yellow, available_lineage
SELECT * EXCLUDE (file_name)
FROM conformed_yellow
JOIN available_lineage USING (file_name)
WHERE service_type = 'yellow'
