-- uses: fact_rows
SELECT md5(concat(
           service_type, '-', vendor_id, '-',
           strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '-',
           strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '-',
           pu_zone_sk, '-', do_zone_sk, '-', payment_type_sk, '-', ratecode_sk, '-',
           trip_distance::VARCHAR::DECIMAL(38, 6), '-', total_amount::VARCHAR::DECIMAL(38, 6)
       )) AS trip_key,
       service_type, vendor_id, pickup_datetime, dropoff_datetime, pu_zone_sk, do_zone_sk,
       payment_type_sk, ratecode_sk, trip_distance, total_amount
FROM fact_rows
