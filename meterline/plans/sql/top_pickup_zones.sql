SELECT CAST(row_number() OVER (ORDER BY trips DESC, zone_name) AS INTEGER) AS rank, zone_name, trips
FROM (SELECT zone_pickup AS zone_name, CAST(count(*) AS BIGINT) AS trips FROM star
      WHERE zone_pickup IS NOT NULL GROUP BY zone_pickup)
ORDER BY trips DESC, zone_name LIMIT 10
