WITH described AS (
    SELECT *, replace(column_type, 'BIGINT', 'INTEGER') AS kind
    FROM (
        SELECT 'yellow_trips' AS table_name, * FROM (DESCRIBE yellow_trips)
        UNION ALL
        SELECT 'green_trips', * FROM (DESCRIBE green_trips)
        UNION ALL
        SELECT 'yellow_landing', * FROM (DESCRIBE yellow_landing)
        UNION ALL
        SELECT 'green_landing', * FROM (DESCRIBE green_landing)
    )
),
required AS (
    SELECT unnest([table_name, replace(table_name, 'trips', 'landing')]) AS table_name,
           column_name, kind AS required_kind
    FROM described
    WHERE table_name LIKE '%trips'
      AND column_name NOT IN ('run_id', 'ingest_ts', 'year', 'month', 'service_type', 'source_url')
),
results (table_name, check_name, violations) AS (
    SELECT table_name,
           unnest(['required_columns', 'column_types']),
           unnest([count(*) FILTER (kind IS NULL), count(*) FILTER (kind <> required_kind)])
    FROM required
    LEFT JOIN described USING (table_name, column_name)
    GROUP BY table_name
    UNION ALL
    SELECT 'yellow_trips', 'not_empty', (count(*) = 0)::BIGINT FROM yellow_trips
    UNION ALL
    SELECT 'green_trips', 'not_empty', (count(*) = 0)::BIGINT FROM green_trips
    UNION ALL
    SELECT 'yellow_landing', 'not_empty', (count(*) = 0)::BIGINT FROM yellow_landing
    UNION ALL
    SELECT 'green_landing', 'not_empty', (count(*) = 0)::BIGINT FROM green_landing
    UNION ALL
    SELECT 'yellow_trips', 'url_contains_http', count(*)
    FROM yellow_trips WHERE source_url IS NULL OR source_url NOT LIKE '%http%'
    UNION ALL
    SELECT 'green_trips', 'url_contains_http', count(*)
    FROM green_trips WHERE source_url IS NULL OR source_url NOT LIKE '%http%'
)
SELECT *, violations = 0 AS passed FROM results
