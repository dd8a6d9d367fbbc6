-- uses: reported_trips
SELECT borough, year, month, sum(total_amount::DECIMAL(28, 8))::DOUBLE AS revenue_usd
FROM reported_trips
LEFT JOIN dim_zone ON pu_zone_sk = zone_sk
GROUP BY ALL
