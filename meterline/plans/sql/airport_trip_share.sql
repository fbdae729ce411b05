SELECT source_month, id_zone_pickup, CAST(count(*) AS BIGINT) AS trips,
    CAST(count(*) FILTER (airport_fee <> 0) AS BIGINT) AS airport_trips,
    CAST(count(*) FILTER (airport_fee IS NULL) AS BIGINT) AS missing_fee_trips,
    CAST(count(*) FILTER (airport_fee <> 0) AS DOUBLE) / count(*) * 100 AS trip_share_pct,
    CAST(coalesce(sum(total_amount) FILTER (airport_fee <> 0), 0) AS DOUBLE)
        / nullif(CAST(sum(total_amount) AS DOUBLE), 0) * 100 AS revenue_share_pct
FROM fact GROUP BY 1, 2
