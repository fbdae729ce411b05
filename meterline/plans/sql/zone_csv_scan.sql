SELECT CAST(locationid AS INTEGER) AS locationid,
    CASE WHEN borough IN ('N/A', '') THEN NULL ELSE borough END AS borough,
    CASE WHEN zone IN ('N/A', '') THEN NULL ELSE zone END AS zone,
    CASE WHEN service_zone IN ('N/A', '') THEN NULL ELSE service_zone END AS service_zone
FROM taxi_zones
