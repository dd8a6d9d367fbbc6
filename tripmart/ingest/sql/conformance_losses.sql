-- uses: conformed_yellow, conformed_green
WITH counts AS (
    SELECT service_type, stage, file_name, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (service_type, stage, file_name, dispatch_note)))
    FROM (
        SELECT 'yellow' AS service_type, 'landed' AS stage, * FROM yellow_landing
        UNION ALL BY NAME
        SELECT 'green' AS service_type, 'landed' AS stage, * FROM green_landing
        UNION ALL BY NAME
        SELECT 'yellow' AS service_type, 'conformed' AS stage, * FROM conformed_yellow
        UNION ALL BY NAME
        SELECT 'green' AS service_type, 'conformed' AS stage, * FROM conformed_green
    )
    GROUP BY service_type, stage, file_name
)
SELECT service_type, file_name, row_count, name AS column_name,
       max(value) AS present_values, max(value) - min(value) AS lost_values
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (service_type, stage, file_name, row_count)))
GROUP BY ALL
HAVING max(value) > min(value)
