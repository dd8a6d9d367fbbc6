SELECT nullif(file_name, '') AS file_name,
       pulocationid,
       tpep_pickup_datetime,
       if(isnan(total_amount), NULL, total_amount) AS total_amount,
       nullif(store_and_fwd_flag, '') AS store_and_fwd_flag,
       nullif(dispatch_note, '') AS dispatch_note
FROM yellow_landing
