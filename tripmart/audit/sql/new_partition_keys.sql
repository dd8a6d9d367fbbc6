-- uses: bronze_labels
SELECT service_type, year, month FROM bronze_labels WHERE year IS NOT NULL AND month IS NOT NULL
EXCEPT
SELECT service_type, year, month FROM stored_coverage
