-- uses: staged_trips, payment_codes, rate_codes
WITH repeated AS (
    SELECT service_type, pickup_datetime,
           list(DISTINCT coalesce(tip_amount, 0)::DECIMAL(28, 8)) AS tips,
           count(DISTINCT passenger_count) AS passenger_counts
    FROM staged_trips
    LEFT JOIN payment_codes USING (payment_type)
    LEFT JOIN rate_codes USING (ratecode_id)
    LEFT JOIN (SELECT DISTINCT locationid AS origin FROM taxi_zones) ON pu_location_id = origin
    LEFT JOIN (SELECT DISTINCT locationid AS goal FROM taxi_zones) ON do_location_id = goal
    WHERE pickup_datetime BETWEEN TIMESTAMP '2009-01-01' AND TIMESTAMP '2025-12-31'
    GROUP BY service_type, vendor_id, pickup_datetime, dropoff_datetime, origin, goal,
             payment_type_sk, ratecode_sk, if(trip_distance >= 0, trip_distance, NULL),
             if(total_amount >= -50, total_amount, NULL)
    HAVING count(*) > 1
)
SELECT service_type, year(pickup_datetime)::INTEGER AS pickup_year,
       count(*) AS repeated_trips,
       count(*) FILTER (len(tips) > 1) AS tip_conflicts,
       count(*) FILTER (passenger_counts > 1) AS passenger_conflicts,
       sum(list_max(tips) - list_min(tips))::DOUBLE AS tip_spread_usd
FROM repeated
GROUP BY ALL
