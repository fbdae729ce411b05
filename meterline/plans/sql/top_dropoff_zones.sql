SELECT CAST(row_number() OVER (ORDER BY trips DESC, zone_name) AS INTEGER) AS rank, zone_name, trips
FROM (SELECT zone_dropoff AS zone_name, CAST(count(*) AS BIGINT) AS trips FROM star
      WHERE zone_dropoff IS NOT NULL GROUP BY zone_dropoff)
ORDER BY trips DESC, zone_name LIMIT 10
