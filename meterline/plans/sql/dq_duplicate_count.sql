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
