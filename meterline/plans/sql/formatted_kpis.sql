SELECT format('{:,}', CAST(round_even(revenue, 0) AS HUGEINT)) || '$' AS revenue_text,
    CASE WHEN rate IS NOT NULL THEN printf('%.2f', rate) || '%' END AS rate_text
FROM (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue,
             CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE total_amount = 0) AS DOUBLE) / count(*) * 100 END AS rate
      FROM star)
