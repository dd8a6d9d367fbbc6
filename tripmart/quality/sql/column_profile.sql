-- uses: staged_trips
SELECT service_type, year, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       min(value) AS min_value,
       max(value) AS max_value
FROM staged_trips
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
))
GROUP BY ALL
