SELECT CAST(count(*) FILTER (WHERE total_amount = 0) AS BIGINT) AS zero_total_trips,
    CAST(count(*) AS BIGINT) AS trips,
    CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE total_amount = 0) AS DOUBLE) / count(*) * 100 END
        AS cancellation_rate
FROM star
