SELECT source_month, payment_method, trips,
    CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY source_month) * 100 AS share_pct
FROM (SELECT source_month,
        CASE id_payment_type WHEN 0 THEN 'Voided trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' END AS payment_method,
        CAST(count(*) AS BIGINT) AS trips
      FROM fact GROUP BY 1, 2)
