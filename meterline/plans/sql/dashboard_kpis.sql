SELECT CAST(count(*) AS BIGINT) AS trips,
    CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
    CAST(count(*) FILTER (WHERE total_amount = 0) AS BIGINT) AS zero_total_trips,
    CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE total_amount = 0) AS DOUBLE) / count(*) * 100 END
        AS cancellation_rate
FROM star
