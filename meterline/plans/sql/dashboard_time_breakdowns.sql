SELECT 'month' AS breakdown, month AS value,
    ['Jan','Fév','Mar','Avr','Mai','Juin','Juil','Aoû','Sep','Oct','Nov','Déc'][month] AS label,
    CAST(count(*) AS BIGINT) AS trips
FROM star WHERE month IS NOT NULL GROUP BY month
UNION ALL
SELECT 'week', week, ['Lun','Mar','Mer','Jeu','Ven','Sam','Dim'][week], CAST(count(*) AS BIGINT)
FROM star WHERE week BETWEEN 1 AND 7 GROUP BY week
UNION ALL
SELECT 'day', day, CAST(day AS VARCHAR), CAST(count(*) AS BIGINT) FROM star WHERE day IS NOT NULL GROUP BY day
UNION ALL
SELECT 'hour', hour, CAST(hour AS VARCHAR) || 'h', CAST(count(*) AS BIGINT) FROM star WHERE hour IS NOT NULL GROUP BY hour
