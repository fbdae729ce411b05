SELECT 'vendorid' AS key_column, CAST(count(DISTINCT vendorid) + max(CASE WHEN vendorid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM lake
UNION ALL SELECT 'tpep_pickup_datetime', CAST(count(DISTINCT tpep_pickup_datetime) + max(CASE WHEN tpep_pickup_datetime IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM lake
UNION ALL SELECT 'tpep_dropoff_datetime', CAST(count(DISTINCT tpep_dropoff_datetime) + max(CASE WHEN tpep_dropoff_datetime IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM lake
