, roles AS (
    SELECT 'id_vendor' AS key_column, CAST(vendorid AS BIGINT) AS value, vendorid IS NULL AS orphan FROM keyed
    UNION ALL SELECT 'id_time_pickup', pickup_key, pickup_key IS NULL OR pickup_key NOT BETWEEN -2147483648 AND 2147483647 FROM keyed
    UNION ALL SELECT 'id_time_dropoff', dropoff_key, dropoff_key IS NULL OR dropoff_key NOT BETWEEN -2147483648 AND 2147483647 FROM keyed
    UNION ALL SELECT 'id_zone_pickup', pulocationid, pulocationid IS NULL OR pulocationid NOT IN (SELECT id_zone FROM zones WHERE id_zone IS NOT NULL) FROM keyed
    UNION ALL SELECT 'id_zone_dropoff', dolocationid, dolocationid IS NULL OR dolocationid NOT IN (SELECT id_zone FROM zones WHERE id_zone IS NOT NULL) FROM keyed
    UNION ALL SELECT 'id_payment_type', payment_type, payment_type IS NULL OR payment_type NOT IN (0, 1, 2, 3, 4, 5) FROM keyed
)
SELECT key_column, CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_rows,
    CAST(count(DISTINCT value) FILTER (WHERE orphan) AS BIGINT) AS orphan_values
FROM roles GROUP BY key_column
