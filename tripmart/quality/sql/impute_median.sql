WITH present AS (
    SELECT passenger_count,
           if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
           if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
           if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
           if(isnan(total_amount), NULL, total_amount) AS total_amount,
           if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge
    FROM yellow_trips
)
-- The upper median is the lower median of the negated values.
SELECT coalesce(COLUMNS(*), -quantile_disc(-COLUMNS(*), 0.5) OVER ()) FROM present
