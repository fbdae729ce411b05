SELECT source_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_month FROM lake
WHERE source_file IN (SELECT file_name FROM (SELECT regexp_extract(file_key, '([^/]*)$', 1) AS file_name, min(offered_at) AS first_offered_at
      FROM landing_files WHERE lower(regexp_extract(file_key, '([^/]*)$', 1)) LIKE '%.parquet' GROUP BY 1) WHERE first_offered_at <= TIMESTAMP '2023-08-01 00:00:00')
  AND source_file NOT IN (SELECT DISTINCT file_name FROM loaded_files WHERE file_name IS NOT NULL)
