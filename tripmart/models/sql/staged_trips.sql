WITH bronze AS (
    SELECT * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, service_type),
           tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, 'yellow' AS service
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT * EXCLUDE (lpep_pickup_datetime, lpep_dropoff_datetime, service_type),
           lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff, 'green' AS service
    FROM green_trips
)
SELECT vendorid AS vendor_id,
       pickup AS pickup_datetime,
       dropoff AS dropoff_datetime,
       passenger_count,
       if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
       ratecodeid AS ratecode_id,
       store_and_fwd_flag,
       pulocationid AS pu_location_id,
       dolocationid AS do_location_id,
       payment_type,
       if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
       if(isfinite(extra), extra, NULL) AS extra,
       if(isfinite(mta_tax), mta_tax, NULL) AS mta_tax,
       if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
       if(isfinite(tolls_amount), tolls_amount, NULL) AS tolls_amount,
       if(isfinite(improvement_surcharge), improvement_surcharge, NULL) AS improvement_surcharge,
       if(isfinite(total_amount), total_amount, NULL) AS total_amount,
       if(isfinite(congestion_surcharge), congestion_surcharge, NULL) AS congestion_surcharge,
       if(isfinite(airport_fee), airport_fee, NULL) AS airport_fee,
       if(isfinite(cbd_congestion_fee), cbd_congestion_fee, NULL) AS cbd_congestion_fee,
       trip_type,
       service AS service_type,
       year,
       month,
       run_id,
       try_strptime(ingest_ts, '%Y-%m-%d %H:%M:%S') AS ingest_ts,
       source_url
FROM bronze
WHERE year IS NOT NULL AND month IS NOT NULL
