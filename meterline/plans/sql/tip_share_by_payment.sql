SELECT *, mean_tip / nullif(mean_fare, 0) * 100 AS tip_share_pct
FROM (SELECT source_month,
        CASE id_payment_type WHEN 0 THEN 'Voided trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' END AS payment_method,
        CAST(count(*) AS BIGINT) AS trips,
        CAST(sum(tip_amount) FILTER (fare_amount IS NOT NULL) AS DOUBLE) / count(tip_amount + fare_amount) AS mean_tip,
        CAST(sum(fare_amount) FILTER (tip_amount IS NOT NULL) AS DOUBLE) / count(tip_amount + fare_amount) AS mean_fare
      FROM fact GROUP BY 1, 2)
