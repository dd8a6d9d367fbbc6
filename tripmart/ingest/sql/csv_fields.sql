-- Each non-empty line of the CSV files as a list of its unquoted fields.
SELECT file_name, line_no,
       line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
       ) AS fields
FROM csv_lines
WHERE line_text <> ''
