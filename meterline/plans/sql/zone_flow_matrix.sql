SELECT id_zone_pickup, id_zone_dropoff, CAST(count(*) AS BIGINT) AS trips,
    CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue
FROM fact GROUP BY id_zone_pickup, id_zone_dropoff
