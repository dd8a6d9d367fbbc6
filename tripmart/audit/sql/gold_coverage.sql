-- uses: fact_rows
SELECT service_type, year, month, count(*) AS trips FROM fact_rows GROUP BY ALL
