WITH headers (report, header) AS (
    VALUES
        ('top_pickup_zones', 'year,month,zone_id,borough,zone,trips'),
        ('top_dropoff_zones', 'year,month,zone_id,borough,zone,trips'),
        ('revenue_by_borough', 'borough,year,month,revenue_usd'),
        ('tips_by_borough',
         'borough,year,month,revenue_gross_usd,tips_usd,revenue_net_ex_tip_usd,tip_pct'),
        ('speed_by_band', 'borough,band,avg_mph'),
        ('duration_percentiles', 'pu_location_id,p50_minutes,p90_minutes,trips'),
        ('trips_by_dow_hour', 'dow,hh,trips'),
        ('peak_hours', 'hh,trips')
),
figures (report, figure) AS (
    SELECT 'top_pickup_zones', trips FROM (${top_pickup_zones})
    UNION ALL
    SELECT 'top_dropoff_zones', trips FROM (${top_dropoff_zones})
    UNION ALL
    SELECT 'revenue_by_borough', revenue_usd FROM (${revenue_by_borough})
    UNION ALL
    SELECT 'tips_by_borough', tips_usd FROM (${tips_by_borough})
    UNION ALL
    SELECT 'speed_by_band', avg_mph FROM (${speed_by_band})
    UNION ALL
    SELECT 'duration_percentiles', trips FROM (${duration_percentiles})
    UNION ALL
    SELECT 'trips_by_dow_hour', trips FROM (${trips_by_dow_hour})
    UNION ALL
    SELECT 'peak_hours', trips FROM (${peak_hours})
)
SELECT report, header,
       count(figures.report) AS row_count,
       coalesce(sum(figure::DECIMAL(28, 8)), 0)::DOUBLE AS control_total
FROM headers
LEFT JOIN figures USING (report)
GROUP BY report, header
