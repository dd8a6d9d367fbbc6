-- uses: fact_rows
SELECT *
FROM fact_rows
WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime <= TIMESTAMP '2019-12-31'
