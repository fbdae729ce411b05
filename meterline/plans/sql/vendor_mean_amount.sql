SELECT vendor_name, mean_total,
    CASE WHEN n > 0 THEN CAST(CAST(rounded_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))::VARCHAR END AS mean_text,
    CASE WHEN n > 0 THEN vendor_name || ': ' || CAST(CAST(rounded_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))::VARCHAR END AS label
FROM (
    SELECT vendor_name, n,
        CASE WHEN n > 0 THEN CAST(cents AS DOUBLE) / 100 / n END AS mean_total,
        CASE WHEN n > 0 THEN sign(cents) * ((2 * abs(cents) + n) // (2 * n)) END AS rounded_cents
    FROM (SELECT vendor_name, count(total_amount) AS n,
                 CAST(sum(CAST(total_amount * 100 AS HUGEINT)) AS HUGEINT) AS cents
          FROM star GROUP BY vendor_name)
)
