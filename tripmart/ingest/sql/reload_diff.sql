-- uses: loaded_yellow_rows, loaded_green_rows
WITH new_side AS (
    SELECT * EXCLUDE (ingest_ts, source_url) FROM loaded_yellow_rows
    UNION ALL BY NAME
    SELECT * EXCLUDE (ingest_ts, source_url) FROM loaded_green_rows
),
old_side AS (
    SELECT * EXCLUDE (run_id, ingest_ts, source_url)
    FROM (
        SELECT * FROM yellow_trips WHERE service_type = 'yellow'
        UNION ALL BY NAME
        SELECT * FROM green_trips WHERE service_type = 'green'
    ) SEMI JOIN new_side USING (service_type, year, month)
),
changes AS (
    SELECT 'unchanged' AS change, * FROM (FROM new_side INTERSECT ALL FROM old_side)
    UNION ALL
    SELECT 'added', * FROM (FROM new_side EXCEPT ALL FROM old_side)
    UNION ALL
    SELECT 'removed', * FROM (FROM old_side EXCEPT ALL FROM new_side)
)
SELECT service_type, year, month,
       count(*) FILTER (change <> 'added') AS old_rows,
       count(*) FILTER (change <> 'removed') AS new_rows,
       count(*) FILTER (change = 'unchanged') AS unchanged,
       count(*) FILTER (change = 'added') AS added,
       count(*) FILTER (change = 'removed') AS removed
FROM changes
GROUP BY ALL
