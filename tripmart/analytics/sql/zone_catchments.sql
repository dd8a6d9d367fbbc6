-- uses: zoned_trips
WITH RECURSIVE routes AS (
    SELECT pu_zone_id, do_zone_id, count(*) AS trips
    FROM zoned_trips
    WHERE pu_zone_id <> do_zone_id
    GROUP BY ALL
),
links AS (
    SELECT zone_id, first(do_zone_id ORDER BY trips DESC, do_zone_id) AS top_destination
    FROM (SELECT DISTINCT unnest([pu_zone_id, do_zone_id]) AS zone_id FROM routes)
    LEFT JOIN routes ON zone_id = pu_zone_id
    GROUP BY zone_id
),
neighbours (here, there) AS (
    SELECT unnest([zone_id, top_destination]), unnest([top_destination, zone_id])
    FROM links
    WHERE top_destination IS NOT NULL
),
connected (zone_id, other) AS (
    SELECT zone_id, zone_id FROM links
    UNION
    SELECT zone_id, there FROM connected JOIN neighbours ON other = here
)
SELECT zone_id, top_destination, min(other) AS catchment_id, count(*) AS catchment_size
FROM links
JOIN connected USING (zone_id)
GROUP BY ALL
