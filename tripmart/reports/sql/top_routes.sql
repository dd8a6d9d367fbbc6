-- uses: zoned_trips
SELECT service_type, year, month,
       row_number() OVER (
           PARTITION BY service_type, year, month ORDER BY count(*) DESC, pu_zone_id, do_zone_id
       )::INTEGER AS route_rank,
       pu_zone_id, do_zone_id,
       count(*) AS trips,
       sum(total_amount::DECIMAL(28, 8))::DOUBLE AS revenue_usd
FROM zoned_trips
WHERE pu_zone_id IS NOT NULL AND do_zone_id IS NOT NULL
GROUP BY service_type, year, month, pu_zone_id, do_zone_id
QUALIFY route_rank <= 10
