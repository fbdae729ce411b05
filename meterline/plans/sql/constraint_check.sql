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
, zone_bad AS (
    SELECT CASE WHEN id_zone IS NULL THEN 'null_key'
                WHEN count(*) OVER (PARTITION BY id_zone) > 1 THEN 'duplicate_key'
                WHEN length(borough) > 255 OR length(name_zone) > 255 OR length(service_zone) > 255 THEN 'too_long' END AS reason
    FROM zones
)
SELECT 'fact_yellow_taxi' AS table_name, reason, CAST(count(*) AS BIGINT) AS rejected_rows FROM classified WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'dimension_time', 'key_out_of_range', CAST(count(*) AS BIGINT) FROM secs
    WHERE k NOT BETWEEN -2147483648 AND 2147483647 HAVING count(*) > 0
UNION ALL SELECT 'dimension_zone', reason, CAST(count(*) AS BIGINT) FROM zone_bad WHERE reason IS NOT NULL GROUP BY reason
