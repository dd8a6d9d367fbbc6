-- uses: staged_trips
WITH cents AS (
    SELECT service_type, vendor_id, year,
           list_transform(
               [total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee],
               lambda amount: (coalesce(amount, 0)::VARCHAR::DECIMAL(28, 2) * 100)::BIGINT
           ) AS amounts,
           amounts[1] - list_sum(amounts[2:]) AS gap
    FROM staged_trips
    WHERE total_amount IS NOT NULL
)
SELECT service_type, vendor_id, year,
       count(*) AS trips,
       count(*) FILTER (gap > 0) AS above,
       count(*) FILTER (gap < 0) AS below,
       sum(gap)::BIGINT AS net_gap_cents
FROM cents
GROUP BY ALL
