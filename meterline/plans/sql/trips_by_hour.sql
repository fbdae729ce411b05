SELECT hour, CAST(hour AS VARCHAR) || 'h' AS hour_label, CAST(count(*) AS BIGINT) AS trips
FROM star WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour
