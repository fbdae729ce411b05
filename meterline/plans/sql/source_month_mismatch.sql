SELECT source_month, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
    CAST(count(*) AS BIGINT) AS rows, min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM lake WHERE source_month IS DISTINCT FROM CAST(date_trunc('month', tpep_pickup_datetime) AS DATE)
GROUP BY 1, 2
