-- uses: silver_trips
SELECT * FROM silver_trips
