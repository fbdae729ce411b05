, means AS (
    SELECT vendor_name, count(total_amount) AS n, CAST(sum(CAST(total_amount * 100 AS HUGEINT)) AS HUGEINT) AS cents
    FROM star GROUP BY vendor_name
), peaks AS (
    SELECT 'month' AS breakdown, (SELECT max(c) FROM (SELECT count(*) c FROM star WHERE month IS NOT NULL GROUP BY month)) AS peak
    UNION ALL SELECT 'week', (SELECT max(c) FROM (SELECT count(*) c FROM star WHERE week BETWEEN 1 AND 7 GROUP BY week))
    UNION ALL SELECT 'day', (SELECT max(c) FROM (SELECT count(*) c FROM star WHERE day IS NOT NULL GROUP BY day))
    UNION ALL SELECT 'hour', (SELECT max(c) FROM (SELECT count(*) c FROM star WHERE hour IS NOT NULL GROUP BY hour))
    UNION ALL SELECT 'pickup_zone', (SELECT max(c) FROM (SELECT count(*) c FROM star WHERE zone_pickup IS NOT NULL GROUP BY zone_pickup))
    UNION ALL SELECT 'dropoff_zone', (SELECT max(c) FROM (SELECT count(*) c FROM star WHERE zone_dropoff IS NOT NULL GROUP BY zone_dropoff))
    UNION ALL SELECT 'vendor_trips', (SELECT max(c) FROM (SELECT count(*) c FROM star WHERE vendor_name IS NOT NULL GROUP BY vendor_name))
    UNION ALL SELECT 'vendor_mean_amount',
        (SELECT max(sign(cents) * ((2 * abs(cents) + n) // (2 * n))) / 100.0 FROM means WHERE n > 0)
)
SELECT breakdown, CAST(peak AS DOUBLE) AS peak FROM peaks
