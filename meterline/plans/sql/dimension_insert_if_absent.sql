, seconds AS (
    SELECT pickup_key AS k, source_file FROM keyed WHERE tpep_pickup_datetime IS NOT NULL
    UNION ALL SELECT dropoff_key, source_file FROM keyed WHERE tpep_dropoff_datetime IS NOT NULL
), held AS (
    SELECT DISTINCT k FROM seconds WHERE source_file IN (SELECT DISTINCT file_name FROM loaded_files WHERE file_name IS NOT NULL)
)
SELECT CAST(k AS INTEGER) AS id_time, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
        CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
        CAST(floor(second(ts)) AS INTEGER) AS seconde, CAST(week(ts) AS INTEGER) AS week,
        CAST(quarter(ts) AS INTEGER) AS trimester
FROM (SELECT k, make_timestamp(k * 1000000) AS ts
      FROM (SELECT DISTINCT k FROM seconds) WHERE k BETWEEN -2147483648 AND 2147483647 AND k NOT IN (SELECT k FROM held))
