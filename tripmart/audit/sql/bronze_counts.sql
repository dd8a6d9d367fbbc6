-- uses: bronze_labels
SELECT service_type, year, month, count(*) AS row_count FROM bronze_labels GROUP BY ALL
