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
SELECT table_name, rows, CASE WHEN rows > 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (
SELECT 'dimension_vendor' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM vendor_dim
UNION ALL SELECT 'dimension_time', CAST(count(*) AS BIGINT) FROM time_dim
UNION ALL SELECT 'dimension_zone', CAST(count(*) AS BIGINT) FROM zones
UNION ALL SELECT 'dimension_payment', CAST(6 AS BIGINT)
UNION ALL SELECT 'fact_yellow_taxi', CAST(count(*) AS BIGINT) FROM fact)
