SELECT source_month, CAST(count(*) AS BIGINT) AS trips,
    CAST(count(*) FILTER (WHERE total_amount = 0) AS BIGINT) AS zero_total_trips,
    CAST(count(*) FILTER (WHERE total_amount = 0) AS DOUBLE) / count(*) * 100 AS cancellation_rate
FROM fact GROUP BY source_month
