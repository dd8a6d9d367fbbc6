-- uses: csv_fields
WITH lines AS (
    SELECT is_header,
           list_transform(fields, lambda field: if(
               field IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field
           )) AS fields,
           list_transform(first(fields) OVER (ORDER BY line_no), lambda name: lower(trim(name)))
               AS names
    FROM csv_fields
    WHERE file_name = (
        SELECT min(file_name) FROM csv_fields
        WHERE file_name IN ('zones_a.csv', 'zones_b.csv', 'zones_c.csv')
    )
),
zones AS (
    SELECT try_cast(fields[list_position(names, 'locationid')] AS DOUBLE) AS id,
           fields[list_position(names, 'borough')] AS borough,
           fields[list_position(names, 'zone')] AS zone,
           fields[list_position(names, 'service_zone')] AS service_zone
    FROM lines
    WHERE NOT is_header
)
SELECT if(id = floor(id), try_cast(id AS BIGINT), NULL) AS locationid, borough, zone, service_zone
FROM zones
