-- uses: reported_trips
SELECT year, month, zone_id, borough, zone, count(*) AS trips
FROM reported_trips
LEFT JOIN dim_zone ON do_zone_sk = zone_sk
GROUP BY year, month, zone_id, borough, zone
QUALIFY rank() OVER (
    PARTITION BY year, month
    ORDER BY count(*) DESC, zone_id NULLS LAST, borough NULLS LAST, zone NULLS LAST
) <= 10
