, offers AS (
    SELECT file_key, regexp_extract(file_key, '([^/]*)$', 1) AS file_name, offered_at, size_bytes FROM landing_files
    WHERE lower(regexp_extract(file_key, '([^/]*)$', 1)) LIKE '%.parquet'
), per_key AS (
    SELECT file_key, file_name, min(offered_at) AS first_offered_at, CAST(count(*) AS BIGINT) AS offers,
        arg_max(size_bytes, offered_at) AS size_bytes
    FROM offers GROUP BY file_key, file_name
), per_file AS (SELECT source_file, count(*) AS n FROM trip_records GROUP BY 1)
SELECT k.file_key, k.file_name, CAST(strptime(regexp_extract(k.file_name, 'yellow_tripdata_(\d{4}-\d{2})', 1) || '-01', '%Y-%m-%d') AS DATE) AS source_month, k.first_offered_at, k.offers,
    k.size_bytes, CAST(coalesce(p.n, 0) AS BIGINT) AS trip_rows, coalesce(p.n, 0) > 0 AS readable,
    k.file_name IN (SELECT DISTINCT file_name FROM loaded_files WHERE file_name IS NOT NULL) AS loaded
FROM per_key k LEFT JOIN per_file p ON p.source_file = k.file_name
