, avail AS (
    SELECT o.file_name, CAST(strptime(regexp_extract(o.file_name, 'yellow_tripdata_(\d{4}-\d{2})', 1) || '-01', '%Y-%m-%d') AS DATE) AS source_month, p.n AS trip_rows
    FROM (SELECT regexp_extract(file_key, '([^/]*)$', 1) AS file_name, min(offered_at) AS first_offered_at
      FROM landing_files WHERE lower(regexp_extract(file_key, '([^/]*)$', 1)) LIKE '%.parquet' GROUP BY 1) o JOIN (SELECT source_file, count(*) AS n FROM trip_records GROUP BY 1) p ON p.source_file = o.file_name
    WHERE o.first_offered_at < TIMESTAMP '2024-09-04 00:00:00'
), chosen AS (SELECT max(source_month) AS source_month FROM avail WHERE source_month < DATE '2024-09-01')
SELECT c.source_month,
    CAST(count(a.file_name) FILTER (WHERE a.file_name NOT IN (SELECT DISTINCT file_name FROM loaded_files WHERE file_name IS NOT NULL)) AS BIGINT) AS files,
    CAST(coalesce(sum(a.trip_rows) FILTER (WHERE a.file_name NOT IN (SELECT DISTINCT file_name FROM loaded_files WHERE file_name IS NOT NULL)), 0) AS BIGINT) AS trip_rows
FROM chosen c JOIN avail a ON a.source_month = c.source_month
WHERE c.source_month IS NOT NULL
GROUP BY c.source_month
