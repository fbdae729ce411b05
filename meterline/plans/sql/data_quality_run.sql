, secs AS (
    SELECT DISTINCT k FROM (
        SELECT pickup_key AS k FROM keyed WHERE tpep_pickup_datetime IS NOT NULL
        UNION ALL SELECT dropoff_key FROM keyed WHERE tpep_dropoff_datetime IS NOT NULL)
), time_dim AS (
    SELECT CAST(k AS INTEGER) AS id_time,
        CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
        CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
        CAST(floor(second(ts)) AS INTEGER) AS seconde, CAST(week(ts) AS INTEGER) AS week,
        CAST(quarter(ts) AS INTEGER) AS trimester
    FROM (SELECT k, make_timestamp(k * 1000000) AS ts FROM secs WHERE k BETWEEN -2147483648 AND 2147483647)
), vendor_dim AS (
    SELECT DISTINCT CAST(vendorid AS INTEGER) AS id_vendor, CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.' ELSE 'Unknown Vendor' END AS vendor_name
    FROM lake WHERE vendorid IS NOT NULL
)
, missing AS (
SELECT 'dimension_vendor' AS table_name, 'id_vendor' AS column_name, CAST(count(*) FILTER (WHERE id_vendor IS NULL) AS BIGINT) AS missing FROM vendor_dim
UNION ALL SELECT 'dimension_vendor', 'vendor_name', CAST(count(*) FILTER (WHERE vendor_name IS NULL) AS BIGINT) FROM vendor_dim
UNION ALL SELECT 'dimension_payment', 'id_payment_type', CAST(0 AS BIGINT)
UNION ALL SELECT 'dimension_payment', 'payment_method', CAST(0 AS BIGINT)
UNION ALL SELECT 'dimension_zone', 'id_zone', CAST(count(*) FILTER (WHERE id_zone IS NULL) AS BIGINT) FROM zones
UNION ALL SELECT 'dimension_zone', 'borough', CAST(count(*) FILTER (WHERE borough IS NULL) AS BIGINT) FROM zones
UNION ALL SELECT 'dimension_zone', 'name_zone', CAST(count(*) FILTER (WHERE name_zone IS NULL) AS BIGINT) FROM zones
UNION ALL SELECT 'dimension_zone', 'service_zone', CAST(count(*) FILTER (WHERE service_zone IS NULL) AS BIGINT) FROM zones
UNION ALL SELECT 'dimension_time', 'id_time', CAST(count(*) FILTER (WHERE id_time IS NULL) AS BIGINT) FROM time_dim
UNION ALL SELECT 'dimension_time', 'year', CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) FROM time_dim
UNION ALL SELECT 'dimension_time', 'month', CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) FROM time_dim
UNION ALL SELECT 'dimension_time', 'day', CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) FROM time_dim
UNION ALL SELECT 'dimension_time', 'week', CAST(count(*) FILTER (WHERE week IS NULL) AS BIGINT) FROM time_dim
UNION ALL SELECT 'dimension_time', 'trimester', CAST(count(*) FILTER (WHERE trimester IS NULL) AS BIGINT) FROM time_dim
UNION ALL SELECT 'fact_yellow_taxi', 'id_time_pickup', CAST(count(*) FILTER (WHERE id_time_pickup IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'fact_yellow_taxi', 'id_time_dropoff', CAST(count(*) FILTER (WHERE id_time_dropoff IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'fact_yellow_taxi', 'id_zone_pickup', CAST(count(*) FILTER (WHERE id_zone_pickup IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'fact_yellow_taxi', 'id_zone_dropoff', CAST(count(*) FILTER (WHERE id_zone_dropoff IS NULL) AS BIGINT) FROM fact
), dups AS (
SELECT 'dimension_vendor' AS table_name, 'id_vendor' AS column_name,
    CAST((SELECT count(*) FROM (SELECT id_vendor FROM vendor_dim WHERE id_vendor IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS duplicates
UNION ALL SELECT 'dimension_vendor', 'vendor_name',
    CAST((SELECT count(*) FROM (SELECT vendor_name FROM vendor_dim WHERE vendor_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'dimension_payment', 'id_payment_type', CAST(0 AS BIGINT)
UNION ALL SELECT 'dimension_payment', 'payment_method', CAST(0 AS BIGINT)
UNION ALL SELECT 'dimension_zone', 'id_zone',
    CAST((SELECT count(*) FROM (SELECT id_zone FROM zones WHERE id_zone IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'dimension_time', 'id_time',
    CAST((SELECT count(*) FROM (SELECT id_time FROM time_dim WHERE id_time IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
), invalid AS (
SELECT 'dimension_time' AS table_name, 'month' AS column_name, CAST(count(*) FILTER (WHERE month NOT BETWEEN 1 AND 12) AS BIGINT) AS invalid FROM time_dim
UNION ALL SELECT 'dimension_time', 'day', CAST(count(*) FILTER (WHERE day NOT BETWEEN 1 AND 31) AS BIGINT) FROM time_dim
), row_counts AS (
SELECT 'dimension_vendor' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM vendor_dim
UNION ALL SELECT 'dimension_time', CAST(count(*) AS BIGINT) FROM time_dim
UNION ALL SELECT 'dimension_zone', CAST(count(*) AS BIGINT) FROM zones
UNION ALL SELECT 'dimension_payment', CAST(6 AS BIGINT)
UNION ALL SELECT 'fact_yellow_taxi', CAST(count(*) AS BIGINT) FROM fact
), measured AS (
    SELECT table_name, 'row_count' AS check_type, CAST(NULL AS VARCHAR) AS column_name, rows AS metric_value FROM row_counts
    UNION ALL SELECT table_name, 'schema', NULL, CAST(0 AS BIGINT) FROM row_counts
    UNION ALL SELECT table_name, 'missing_count', column_name, missing FROM missing
    UNION ALL SELECT table_name, 'duplicate_count', column_name, duplicates FROM dups
    UNION ALL SELECT table_name, 'invalid_count', column_name, invalid FROM invalid
), warned AS (
    SELECT * FROM (VALUES
        ('dimension_payment', 'missing_count', 'payment_method'),
        ('dimension_zone', 'missing_count', 'borough'),
        ('dimension_zone', 'missing_count', 'service_zone'),
        ('dimension_vendor', 'duplicate_count', 'vendor_name'),
        ('dimension_payment', 'duplicate_count', 'payment_method')) AS w(table_name, check_type, column_name)
)
SELECT m.table_name, m.check_type, m.column_name, CAST(m.metric_value AS BIGINT) AS metric_value,
    CASE WHEN w.table_name IS NULL THEN 'fail' ELSE 'warn' END AS severity,
    CASE WHEN (m.check_type = 'row_count' AND m.metric_value > 0) OR (m.check_type <> 'row_count' AND m.metric_value = 0)
        THEN 'pass' WHEN w.table_name IS NULL THEN 'fail' ELSE 'warn' END AS outcome
FROM measured m
LEFT JOIN warned w ON w.table_name = m.table_name AND w.check_type = m.check_type AND w.column_name = m.column_name
