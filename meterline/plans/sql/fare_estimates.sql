, metered AS (
    SELECT *, floor(trip_distance) AS miles, floor((dropoff_key - pickup_key) / 300) AS slot
    FROM keyed
    WHERE lower(source_file) LIKE '%.parquet' AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan')
        AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_dropoff_datetime IS NOT NULL
),
latest AS (SELECT max(source_month) AS month FROM lake WHERE lower(source_file) LIKE '%.parquet'),
earlier AS (SELECT * FROM metered WHERE source_month < (SELECT month FROM latest)),
like_it AS (SELECT miles, slot, quantile_disc(fare_amount, 0.5) AS fare FROM earlier GROUP BY 1, 2),
as_far AS (SELECT miles, quantile_disc(fare_amount, 0.5) AS fare FROM earlier GROUP BY 1),
overall AS (SELECT quantile_disc(fare_amount, 0.5) AS fare FROM earlier HAVING count(*) > 0)
SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, trip_distance, fare_amount,
    coalesce(l.fare, a.fare, o.fare) AS estimated_fare
FROM metered m CROSS JOIN overall o
LEFT JOIN like_it l ON m.miles = l.miles AND m.slot = l.slot
LEFT JOIN as_far a ON m.miles = a.miles
WHERE m.source_month = (SELECT month FROM latest)
