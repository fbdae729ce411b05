SELECT month, ['Jan','Fév','Mar','Avr','Mai','Juin','Juil','Aoû','Sep','Oct','Nov','Déc'][month] AS month_label,
    CAST(count(*) AS BIGINT) AS trips
FROM star WHERE month IS NOT NULL GROUP BY month ORDER BY month
