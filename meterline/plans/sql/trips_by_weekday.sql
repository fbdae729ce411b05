SELECT weekday, ['Lun','Mar','Mer','Jeu','Ven','Sam','Dim'][weekday] AS weekday_label, CAST(count(*) AS BIGINT) AS trips
FROM star WHERE weekday IS NOT NULL GROUP BY weekday ORDER BY weekday
