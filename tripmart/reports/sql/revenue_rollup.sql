-- uses: zoned_trips
SELECT (4 - bit_count(grouping(service_type, year, month, pu_borough)))::INTEGER AS depth,
       service_type, year, month, pu_borough AS borough,
       count(*) AS trips,
       sum(total_amount::DECIMAL(28, 8))::DOUBLE AS revenue_usd,
       count(DISTINCT pu_zone_sk) AS pickup_zones
FROM zoned_trips
GROUP BY ROLLUP (service_type, year, month, pu_borough)
HAVING count(*) > 0
