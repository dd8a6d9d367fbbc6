SELECT file_name,
       vendorid,
       try_strptime(regexp_replace(lpep_pickup_datetime, '\.\d+$', ''),
                    ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS lpep_pickup_datetime,
       try_strptime(regexp_replace(lpep_dropoff_datetime, '\.\d+$', ''),
                    ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS lpep_dropoff_datetime,
       try_cast(if(passenger_count % 1 = 0, passenger_count, NULL) AS INTEGER) AS passenger_count,
       if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
       try_cast(if(ratecodeid % 1 = 0, ratecodeid, NULL) AS INTEGER) AS ratecodeid,
       store_and_fwd_flag,
       pulocationid,
       dolocationid,
       try_cast(if(payment_type % 1 = 0, payment_type, NULL) AS INTEGER) AS payment_type,
       if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
       if(isnan(extra), NULL, extra) AS extra,
       if(isnan(mta_tax), NULL, mta_tax) AS mta_tax,
       if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
       if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
       if(isnan(improvement_surcharge), NULL, improvement_surcharge) AS improvement_surcharge,
       if(isnan(total_amount), NULL, total_amount) AS total_amount,
       if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge,
       try_cast(if(trip_type % 1 = 0, trip_type, NULL) AS INTEGER) AS trip_type,
       if(isnan(cbd_congestion_fee), NULL, cbd_congestion_fee) AS cbd_congestion_fee,
       NULL::DOUBLE AS ehail_fee
FROM green_landing
