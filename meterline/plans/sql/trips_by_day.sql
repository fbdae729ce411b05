SELECT day, CAST(count(*) AS BIGINT) AS trips FROM star WHERE day IS NOT NULL GROUP BY day ORDER BY day
