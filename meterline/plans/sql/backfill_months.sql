, avail AS (
    SELECT o.file_name, CAST(strptime(regexp_extract(o.file_name, 'yellow_tripdata_(\d{4}-\d{2})', 1) || '-01', '%Y-%m-%d') AS DATE) AS source_month, p.n AS trip_rows
    FROM (SELECT regexp_extract(file_key, '([^/]*)$', 1) AS file_name, min(offered_at) AS first_offered_at
      FROM landing_files WHERE lower(regexp_extract(file_key, '([^/]*)$', 1)) LIKE '%.parquet' GROUP BY 1) o JOIN (SELECT source_file, count(*) AS n FROM trip_records GROUP BY 1) p ON p.source_file = o.file_name
    WHERE o.first_offered_at < TIMESTAMP '2024-01-01 00:00:00'
), held AS (SELECT DISTINCT CAST(strptime(regexp_extract(file_name, 'yellow_tripdata_(\d{4}-\d{2})', 1) || '-01', '%Y-%m-%d') AS DATE) AS source_month FROM (SELECT DISTINCT file_name FROM loaded_files WHERE file_name IS NOT NULL))
SELECT source_month, CAST(count(*) AS BIGINT) AS files, CAST(sum(trip_rows) AS BIGINT) AS trip_rows
FROM avail WHERE source_month BETWEEN DATE '2023-01-01' AND DATE '2023-12-01'
  AND source_month NOT IN (SELECT source_month FROM held WHERE source_month IS NOT NULL)
GROUP BY source_month
