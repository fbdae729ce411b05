, timed AS (
    SELECT id_zone_pickup AS a, id_zone_dropoff AS b, CAST(id_time_dropoff AS BIGINT) - id_time_pickup AS seconds,
        CASE id_vendor WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.' ELSE 'Unknown Vendor' END AS vendor_name
    FROM fact WHERE id_time_dropoff > id_time_pickup
), own AS (
    SELECT a, b, vendor_name, count(*) AS n, sum(seconds) AS s FROM timed GROUP BY 1, 2, 3
), compared AS (
    SELECT o.vendor_name, o.a, o.b, o.n, o.s, sum(x.s) / sum(x.n) AS expected
    FROM own o JOIN own x ON x.a = o.a AND x.b = o.b AND x.vendor_name <> o.vendor_name GROUP BY 1, 2, 3, 4, 5
)
SELECT vendor_name, CAST(count(*) AS BIGINT) AS routes, CAST(sum(n) AS BIGINT) AS trips, sum(s) / sum(n) AS mean_seconds,
    sum(n * expected) / sum(n) AS expected_seconds, sum(s) / sum(n * expected) * 100 AS duration_index
FROM compared GROUP BY 1
