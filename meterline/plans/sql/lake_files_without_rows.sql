SELECT DISTINCT regexp_extract(file_key, '([^/]*)$', 1) AS file_name, file_key,
    CAST(strptime(regexp_extract(regexp_extract(file_key, '([^/]*)$', 1), 'yellow_tripdata_(\d{4}-\d{2})', 1) || '-01', '%Y-%m-%d') AS DATE) AS source_month
FROM landing_files
WHERE lower(regexp_extract(file_key, '([^/]*)$', 1)) LIKE '%.parquet'
  AND regexp_extract(file_key, '([^/]*)$', 1) NOT IN (SELECT DISTINCT source_file FROM trip_records)
