SELECT CASE id_vendor WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.'
        ELSE 'Unknown Vendor' END AS vendor_name,
    CAST(count(*) AS BIGINT) AS trips,
    CAST(sum(CAST(id_time_dropoff AS BIGINT) - id_time_pickup) AS DOUBLE) / count(*) / 60 AS mean_duration_min,
    CAST(count(*) FILTER (WHERE id_time_dropoff < id_time_pickup) AS BIGINT) AS negative_duration_trips
FROM fact GROUP BY 1
