-- uses: bronze_labels, gold_coverage
WITH fates AS (
    SELECT *, CASE WHEN year IS NULL OR month IS NULL THEN 'unlabelled'
                   WHEN pickup BETWEEN TIMESTAMP '2009-01-01' AND TIMESTAMP '2025-12-31'
                       THEN 'silver'
                   ELSE 'out_of_window'
              END AS fate
    FROM bronze_labels
)
SELECT service_type, year, month,
       count(*) AS bronze_rows,
       count(*) FILTER (fate = 'unlabelled') AS unlabelled,
       count(*) FILTER (fate = 'out_of_window') AS out_of_window,
       count(*) FILTER (fate = 'silver') - coalesce(max(trips), 0) AS duplicates,
       coalesce(max(trips), 0) AS fact_rows
FROM fates
LEFT JOIN gold_coverage USING (service_type, year, month)
GROUP BY ALL
