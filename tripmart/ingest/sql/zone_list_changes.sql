-- uses: load_zones_csv, staged_trips
WITH lists AS (
    SELECT is_new, locationid AS zone_id,
           list_sort(list(DISTINCT borough)) AS boroughs, list_sort(list(DISTINCT zone)) AS names
    FROM (SELECT false AS is_new, * FROM taxi_zones UNION ALL SELECT true, * FROM load_zones_csv)
    WHERE locationid IS NOT NULL
    GROUP BY ALL
)
SELECT zone_id,
       CASE WHEN before.zone_id IS NULL THEN 'added'
            WHEN after.zone_id IS NULL THEN 'withdrawn'
            WHEN before.boroughs IS DISTINCT FROM after.boroughs THEN 'moved'
            WHEN before.names IS DISTINCT FROM after.names THEN 'renamed'
       END AS change,
       (SELECT count(*) FROM staged_trips WHERE pu_location_id = zone_id) AS pickups,
       (SELECT count(*) FROM staged_trips WHERE do_location_id = zone_id) AS dropoffs
FROM (FROM lists WHERE NOT is_new) AS before
FULL JOIN (FROM lists WHERE is_new) AS after USING (zone_id)
WHERE change IS NOT NULL
