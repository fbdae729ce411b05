, timed AS (
    SELECT CAST(id_time_pickup AS BIGINT) AS a, CAST(id_time_dropoff AS BIGINT) AS z FROM fact WHERE id_time_dropoff > id_time_pickup
), touched AS (
    SELECT h, sum(least(z, (h + 1) * 3600) - greatest(a, h * 3600)) AS seconds
    FROM (SELECT a, z, unnest(range(CAST(floor(a / 3600) AS BIGINT), CAST(floor((z - 1) / 3600) AS BIGINT) + 1)) AS h FROM timed) GROUP BY 1
), changes AS (
    SELECT t, sum(change) AS change FROM (
        SELECT a AS t, 1 AS change FROM timed UNION ALL SELECT z, -1 FROM timed UNION ALL SELECT h * 3600, 0 FROM touched
    ) GROUP BY 1
), levels AS (
    SELECT CAST(floor(t / 3600) AS BIGINT) AS h, sum(change) OVER (ORDER BY t) AS level FROM changes
)
SELECT DATE '1970-01-01' + CAST(floor(h / 24) AS INTEGER) AS day, CAST(((h % 24) + 24) % 24 AS INTEGER) AS hour,
    CAST(max(level) AS BIGINT) AS peak_trips, any_value(seconds) / 3600 AS mean_trips
FROM levels JOIN touched USING (h) GROUP BY h
