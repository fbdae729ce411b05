, problems AS (
    SELECT source_month, 'dropoff_before_pickup' AS problem FROM fact WHERE id_time_dropoff < id_time_pickup
    UNION ALL SELECT source_month, 'missing_total' FROM fact WHERE total_amount IS NULL
    UNION ALL SELECT source_month, 'negative_total' FROM fact WHERE total_amount < 0
    UNION ALL SELECT source_month, 'total_mismatch' FROM fact
    WHERE total_amount <> coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
        + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0)
)
SELECT p.source_month, p.problem, CAST(count(*) AS BIGINT) AS trips, count(*) / any_value(f.n) * 100 AS share_pct
FROM problems p JOIN (SELECT source_month, count(*) AS n FROM fact GROUP BY 1) f ON f.source_month = p.source_month GROUP BY 1, 2
