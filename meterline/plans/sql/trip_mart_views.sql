-- Warehouse rows, zone dimension, classified trips, fact and star frame over the input
-- tables trip_records and taxi_zones (DuckDB dialect). Each query file appends its SELECT.
-- NaN is recognised by its text form: isnan() can be folded wrongly from Parquet statistics.
WITH lake AS (
    SELECT *,
        CAST(strptime(regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})', 1) || '-01', '%Y-%m-%d') AS DATE)
            AS source_month
    FROM trip_records
),
zones AS (
    SELECT CAST(locationid AS INTEGER) AS id_zone,
        CASE WHEN borough IN ('N/A', '') THEN NULL ELSE borough END AS borough,
        CASE WHEN zone IN ('N/A', '') THEN NULL ELSE zone END AS name_zone,
        CASE WHEN service_zone IN ('N/A', '') THEN NULL ELSE service_zone END AS service_zone
    FROM taxi_zones
),
keyed AS (
    SELECT *,
        (epoch_us(tpep_pickup_datetime) - ((epoch_us(tpep_pickup_datetime) % 1000000) + 1000000) % 1000000) // 1000000
            AS pickup_key,
        (epoch_us(tpep_dropoff_datetime) - ((epoch_us(tpep_dropoff_datetime) % 1000000) + 1000000) % 1000000) // 1000000
            AS dropoff_key,
        CASE WHEN (CAST(fare_amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE TRY_CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(10,2)) END AS m_fare_amount,
        CASE WHEN (CAST(extra AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE TRY_CAST(CAST(extra AS VARCHAR) AS DECIMAL(10,2)) END AS m_extra,
        CASE WHEN (CAST(mta_tax AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE TRY_CAST(CAST(mta_tax AS VARCHAR) AS DECIMAL(10,2)) END AS m_mta_tax,
        CASE WHEN (CAST(tip_amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE TRY_CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(10,2)) END AS m_tip_amount,
        CASE WHEN (CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE TRY_CAST(CAST(tolls_amount AS VARCHAR) AS DECIMAL(10,2)) END AS m_tolls_amount,
        CASE WHEN (CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE TRY_CAST(CAST(improvement_surcharge AS VARCHAR) AS DECIMAL(10,2)) END AS m_improvement_surcharge,
        CASE WHEN (CAST(total_amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) END AS m_total_amount,
        CASE WHEN (CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE TRY_CAST(CAST(congestion_surcharge AS VARCHAR) AS DECIMAL(10,2)) END AS m_congestion_surcharge,
        CASE WHEN (CAST(airport_fee AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE TRY_CAST(CAST(airport_fee AS VARCHAR) AS DECIMAL(10,2)) END AS m_airport_fee
    FROM lake
),
classified AS (
    SELECT *,
        CASE
            WHEN vendorid IS NULL THEN 'null_vendor'
            WHEN pickup_key IS NULL OR pickup_key NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_pickup_time'
            WHEN dropoff_key IS NULL OR dropoff_key NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_dropoff_time'
            WHEN pulocationid IS NULL OR pulocationid NOT IN (SELECT id_zone FROM zones WHERE id_zone IS NOT NULL)
                THEN 'unknown_pickup_zone'
            WHEN dolocationid IS NULL OR dolocationid NOT IN (SELECT id_zone FROM zones WHERE id_zone IS NOT NULL)
                THEN 'unknown_dropoff_zone'
            WHEN payment_type IS NULL OR payment_type NOT IN (0, 1, 2, 3, 4, 5) THEN 'unknown_payment'
            WHEN (fare_amount IS NOT NULL AND NOT (CAST(fare_amount AS VARCHAR) IN ('nan', '-nan')) AND m_fare_amount IS NULL)
              OR (extra IS NOT NULL AND NOT (CAST(extra AS VARCHAR) IN ('nan', '-nan')) AND m_extra IS NULL)
              OR (mta_tax IS NOT NULL AND NOT (CAST(mta_tax AS VARCHAR) IN ('nan', '-nan')) AND m_mta_tax IS NULL)
              OR (tip_amount IS NOT NULL AND NOT (CAST(tip_amount AS VARCHAR) IN ('nan', '-nan')) AND m_tip_amount IS NULL)
              OR (tolls_amount IS NOT NULL AND NOT (CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan')) AND m_tolls_amount IS NULL)
              OR (improvement_surcharge IS NOT NULL AND NOT (CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan')) AND m_improvement_surcharge IS NULL)
              OR (total_amount IS NOT NULL AND NOT (CAST(total_amount AS VARCHAR) IN ('nan', '-nan')) AND m_total_amount IS NULL)
              OR (congestion_surcharge IS NOT NULL AND NOT (CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan')) AND m_congestion_surcharge IS NULL)
              OR (airport_fee IS NOT NULL AND NOT (CAST(airport_fee AS VARCHAR) IN ('nan', '-nan')) AND m_airport_fee IS NULL)
                THEN 'amount_overflow'
        END AS reason
    FROM keyed
),
fact AS (
    SELECT CAST(vendorid AS INTEGER) AS id_vendor,
        CAST(pickup_key AS INTEGER) AS id_time_pickup,
        CAST(dropoff_key AS INTEGER) AS id_time_dropoff,
        CAST(pulocationid AS INTEGER) AS id_zone_pickup,
        CAST(dolocationid AS INTEGER) AS id_zone_dropoff,
        CAST(payment_type AS INTEGER) AS id_payment_type,
        m_fare_amount AS fare_amount, m_extra AS extra, m_mta_tax AS mta_tax, m_tip_amount AS tip_amount,
        m_tolls_amount AS tolls_amount, m_improvement_surcharge AS improvement_surcharge,
        m_total_amount AS total_amount, m_congestion_surcharge AS congestion_surcharge, m_airport_fee AS airport_fee,
        source_month
    FROM classified
    WHERE reason IS NULL
),
fact_times AS (
    SELECT *, make_timestamp(CAST(id_time_pickup AS BIGINT) * 1000000) AS pickup_second
    FROM fact
),
star AS (
    SELECT
        CASE f.id_vendor WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.'
            ELSE 'Unknown Vendor' END AS vendor_name,
        CAST(month(f.pickup_second) AS INTEGER) AS month,
        CAST(week(f.pickup_second) AS INTEGER) AS week,
        CAST(day(f.pickup_second) AS INTEGER) AS day,
        CAST(hour(f.pickup_second) AS INTEGER) AS hour,
        zp.name_zone AS zone_pickup,
        zd.name_zone AS zone_dropoff,
        f.total_amount,
        CASE f.id_payment_type WHEN 0 THEN 'Voided trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' END AS payment_method,
        CAST(isodow(f.pickup_second) AS INTEGER) AS weekday,
        f.source_month
    FROM fact_times f
    JOIN zones zp ON f.id_zone_pickup = zp.id_zone
    JOIN zones zd ON f.id_zone_dropoff = zd.id_zone
)
