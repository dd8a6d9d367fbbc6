SELECT DISTINCT md5(coalesce(locationid::VARCHAR, '')) AS zone_sk, locationid AS zone_id,
       borough, zone
FROM taxi_zones
