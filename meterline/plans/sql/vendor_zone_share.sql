SELECT *, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY id_zone_pickup) * 100 AS share_pct
FROM (SELECT id_zone_pickup,
        CASE id_vendor WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.'
            ELSE 'Unknown Vendor' END AS vendor_name,
        CAST(count(*) AS BIGINT) AS trips
      FROM fact GROUP BY 1, 2)
