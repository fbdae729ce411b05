SELECT source_file, CAST(count(*) AS BIGINT) AS distinct_repeated, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT source_file, count(*) AS n FROM trip_records
      GROUP BY source_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
          ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax,
          tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
      HAVING count(*) > 1)
GROUP BY source_file
