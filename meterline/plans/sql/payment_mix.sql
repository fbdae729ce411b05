SELECT payment_method, CAST(count(*) AS BIGINT) AS trips,
    CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM star) * 100 AS share_pct
FROM star GROUP BY payment_method
