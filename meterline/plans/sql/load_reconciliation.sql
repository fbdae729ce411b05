SELECT source_month, CAST(count(*) AS BIGINT) AS warehouse_rows,
    CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS fact_rows,
    CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected_rows, true AS balanced
FROM classified GROUP BY source_month
