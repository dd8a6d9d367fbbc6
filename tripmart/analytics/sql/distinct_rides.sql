-- uses: staged_trips
-- The exact figures that approx_distinct_trips estimates.
SELECT (3 - bit_count(grouping(year, month)))::INTEGER AS depth, service_type, year, month,
       count(*) AS row_count,
       count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime,
                       pu_location_id, do_location_id)) AS distinct_trips
FROM staged_trips
GROUP BY service_type, ROLLUP (year, month)
