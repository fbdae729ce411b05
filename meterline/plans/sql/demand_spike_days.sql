, days AS (
    SELECT CAST(unnest(generate_series(source_month, last_day(source_month), INTERVAL 1 DAY)) AS DATE) AS pickup_date
    FROM (SELECT DISTINCT source_month FROM fact)
), filled AS (
    SELECT z.id_zone_pickup, d.pickup_date, CAST(isodow(d.pickup_date) AS INTEGER) AS weekday, count(f.id_zone_pickup) AS trips
    FROM (SELECT DISTINCT id_zone_pickup FROM fact) z CROSS JOIN days d
    LEFT JOIN fact_times f ON f.id_zone_pickup = z.id_zone_pickup AND CAST(f.pickup_second AS DATE) = d.pickup_date
    GROUP BY 1, 2
), usual AS (
    SELECT *, avg(trips) OVER w AS usual_trips, stddev_pop(trips) OVER w AS spread FROM filled WINDOW w AS (PARTITION BY id_zone_pickup, weekday)
)
SELECT id_zone_pickup, pickup_date, weekday, CAST(trips AS BIGINT) AS trips, usual_trips, spread
FROM usual WHERE trips > usual_trips + 3 * spread
