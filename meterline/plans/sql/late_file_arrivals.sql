, files AS (
    SELECT regexp_extract(file_key, '([^/]*)$', 1) AS file_name, CAST(min(offered_at) AS DATE) AS offered
    FROM landing_files WHERE lower(file_key) LIKE '%.parquet' GROUP BY 1
), lags AS (
    SELECT CAST(strptime(regexp_extract(file_name, 'yellow_tripdata_(\d{4}-\d{2})', 1) || '-01', '%Y-%m-%d') AS DATE) AS source_month, offered
    FROM files WHERE file_name IN (SELECT source_file FROM trip_records) AND regexp_matches(file_name, 'yellow_tripdata_\d{4}-\d{2}')
), months AS (
    SELECT CAST(unnest(generate_series((SELECT min(source_month) FROM lags), (SELECT max(source_month) FROM lags), INTERVAL 1 MONTH)) AS DATE) AS source_month
)
SELECT m.source_month, CAST(count(l.offered) AS BIGINT) AS files,
    CAST(min(l.offered - last_day(l.source_month)) AS INTEGER) AS first_lag_days, CAST(max(l.offered - last_day(l.source_month)) AS INTEGER) AS last_lag_days
FROM months m LEFT JOIN lags l ON l.source_month = m.source_month GROUP BY 1
