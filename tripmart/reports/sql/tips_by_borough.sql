-- uses: pickup_range_rows
-- Amounts are whole hundred-millionths here, so that the share is rounded exactly.
WITH sums AS (
    SELECT borough, year, month,
           sum((total_amount * 1e8)::HUGEINT) AS gross,
           coalesce(sum((tip_amount * 1e8)::HUGEINT), 0) AS tips
    FROM pickup_range_rows
    LEFT JOIN dim_zone ON pu_zone_sk = zone_sk
    GROUP BY ALL
)
SELECT borough, year, month,
       gross / 1e8 AS revenue_gross_usd,
       tips / 1e8 AS tips_usd,
       (gross - tips) / 1e8 AS revenue_net_ex_tip_usd,
       CASE WHEN tips <> 0 AND gross <> 0 THEN
           sign(tips) * sign(gross) * ((20000 * abs(tips) + abs(gross)) // (2 * abs(gross))) / 100
       END AS tip_pct
FROM sums
