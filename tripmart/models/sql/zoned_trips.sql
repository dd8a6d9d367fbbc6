-- uses: fact_rows
-- Each fact row once, with the id and the least borough of both of its zones.
WITH zones AS (SELECT zone_sk, zone_id, min(borough) AS borough FROM dim_zone GROUP BY ALL)
SELECT t.*,
       origin.zone_id AS pu_zone_id, origin.borough AS pu_borough,
       destination.zone_id AS do_zone_id, destination.borough AS do_borough
FROM fact_rows t
LEFT JOIN zones origin ON t.pu_zone_sk = origin.zone_sk
LEFT JOIN zones destination ON t.do_zone_sk = destination.zone_sk
