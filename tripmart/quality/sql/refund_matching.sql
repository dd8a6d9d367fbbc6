-- uses: staged_trips
SELECT *, greatest(refunds - charges, 0) AS unmatched
FROM (
    SELECT service_type, vendor_id, pickup_datetime, dropoff_datetime,
           pu_location_id, do_location_id, abs(total_amount) AS amount,
           count(*) FILTER (total_amount < 0) AS refunds,
           count(*) FILTER (total_amount > 0) AS charges
    FROM staged_trips
    GROUP BY ALL
)
WHERE refunds > 0
