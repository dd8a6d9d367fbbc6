-- uses: csv_fields
SELECT replace(file_name, '_map.csv', '') AS code_set,
       try_cast(regexp_extract(fields[1], '^\s*[+-]?\d+\s*$') AS INTEGER) AS code,
       fields[2] AS description
FROM csv_fields
WHERE file_name IN ('payment_map.csv', 'rate_map.csv') AND NOT is_header
