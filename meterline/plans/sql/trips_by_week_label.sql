SELECT week, ['Lun','Mar','Mer','Jeu','Ven','Sam','Dim'][week] AS week_label, CAST(count(*) AS BIGINT) AS trips
FROM star WHERE week BETWEEN 1 AND 7 GROUP BY week ORDER BY week
