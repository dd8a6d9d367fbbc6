-- uses: fact_rows
SELECT * FROM fact_rows WHERE year(pickup_datetime) = 2019
