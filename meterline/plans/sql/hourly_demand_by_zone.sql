SELECT id_zone_pickup, CAST(hour(pickup_second) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips
FROM fact_times GROUP BY 1, 2
