-- uses: fact_rows
SELECT * FROM fact_rows WHERE tip_amount < 0
