SELECT id_zone_pickup, id_zone_dropoff, CAST(count(*) AS BIGINT) AS timed_trips,
    CAST(quantile_disc(seconds, 0.5) AS BIGINT) AS median_seconds, CAST(quantile_disc(seconds, 0.9) AS BIGINT) AS p90_seconds
FROM (SELECT *, CAST(id_time_dropoff AS BIGINT) - id_time_pickup AS seconds FROM fact)
WHERE seconds > 0 GROUP BY 1, 2
