, loaded_now AS (
    SELECT file_name FROM (SELECT DISTINCT file_name FROM loaded_files WHERE file_name IS NOT NULL)
    UNION SELECT file_name FROM (SELECT regexp_extract(file_key, '([^/]*)$', 1) AS file_name, min(offered_at) AS first_offered_at
      FROM landing_files WHERE lower(regexp_extract(file_key, '([^/]*)$', 1)) LIKE '%.parquet' GROUP BY 1) WHERE first_offered_at <= TIMESTAMP '2023-08-01 00:00:00'
)
SELECT source_month, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS trips,
    CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected
FROM classified WHERE source_file IN (SELECT file_name FROM loaded_now)
GROUP BY source_month HAVING count(*) FILTER (WHERE reason IS NULL) > 0
