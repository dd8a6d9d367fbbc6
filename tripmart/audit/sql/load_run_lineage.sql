-- uses: staged_trips
SELECT service_type, year, month, run_id,
       count(*) AS row_count,
       min(ingest_ts) AS first_ingest_ts,
       max(ingest_ts) AS last_ingest_ts,
       count(*) - count(ingest_ts) AS bad_ingest_rows,
       count(DISTINCT source_url) AS source_urls,
       count(*) OVER (PARTITION BY service_type, year, month) AS runs_in_month,
       row_number() OVER (
           PARTITION BY service_type, year, month
           ORDER BY max(ingest_ts) DESC NULLS LAST, run_id DESC NULLS LAST
       ) = 1 AS is_latest
FROM staged_trips
GROUP BY service_type, year, month, run_id
