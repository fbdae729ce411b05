SELECT CAST(k AS INTEGER) AS id_payment_type, CAST(n AS BIGINT) AS trips_using,
    CASE WHEN n > 0 THEN 'refused' WHEN k BETWEEN 0 AND 5 THEN 'deleted' ELSE 'absent' END AS outcome
FROM (SELECT r.k, (SELECT count(*) FROM fact WHERE id_payment_type = r.k) AS n
      FROM (SELECT DISTINCT key_value AS k FROM deletion_requests WHERE target = 'payment') r)
