, coded AS (
    SELECT source_month, unnest([
        {'c': 'vendorid', 'v': CAST(vendorid AS VARCHAR)}, {'c': 'passenger_count', 'v': CAST(passenger_count AS VARCHAR)},
        {'c': 'ratecodeid', 'v': CAST(ratecodeid AS VARCHAR)}, {'c': 'store_and_fwd_flag', 'v': store_and_fwd_flag},
        {'c': 'pulocationid', 'v': CAST(pulocationid AS VARCHAR)}, {'c': 'dolocationid', 'v': CAST(dolocationid AS VARCHAR)},
        {'c': 'payment_type', 'v': CAST(payment_type AS VARCHAR)}]) AS x
    FROM lake
), counts AS (
    SELECT source_month, x.c AS column_name, x.v AS v, count(*) AS n FROM coded GROUP BY 1, 2, 3
), months AS (
    SELECT source_month, count(*) AS rows, lag(source_month) OVER (ORDER BY source_month) AS previous_month, lag(count(*)) OVER (ORDER BY source_month) AS previous_rows
    FROM lake GROUP BY 1
), here AS (
    SELECT m.*, c.column_name, c.v, c.n FROM months m JOIN counts c ON c.source_month = m.source_month
), gone AS (
    SELECT m.source_month, c.column_name, c.v, c.n FROM months m JOIN counts c ON c.source_month = m.previous_month
)
SELECT h.source_month, h.column_name, any_value(h.previous_month) AS previous_month,
    coalesce(sum(h.n) FILTER (h.v IS NULL), 0) / any_value(h.rows) * 100 AS null_share_pct,
    CASE WHEN any_value(h.previous_month) IS NOT NULL THEN CAST(count(*) FILTER (h.v IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM counts e WHERE e.column_name = h.column_name AND e.v = h.v AND e.source_month < h.source_month)) AS BIGINT) END AS new_values,
    CASE WHEN any_value(h.previous_month) IS NOT NULL THEN 100 - 100 * sum(least(h.n / h.rows, coalesce(g.n, 0) / h.previous_rows)) END AS shift_pct
FROM here h LEFT JOIN gone g ON g.source_month = h.source_month AND g.column_name = h.column_name AND g.v IS NOT DISTINCT FROM h.v
GROUP BY 1, 2
