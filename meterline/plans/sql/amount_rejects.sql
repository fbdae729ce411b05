SELECT * FROM (SELECT source_file, 'fare_amount' AS column_name, fare_amount AS raw_value, CASE WHEN CAST(fare_amount AS VARCHAR) IN ('nan', '-nan') THEN 'nan' WHEN fare_amount IS NOT NULL AND m_fare_amount IS NULL THEN 'overflow' END AS problem FROM keyed UNION ALL SELECT source_file, 'extra' AS column_name, extra AS raw_value, CASE WHEN CAST(extra AS VARCHAR) IN ('nan', '-nan') THEN 'nan' WHEN extra IS NOT NULL AND m_extra IS NULL THEN 'overflow' END AS problem FROM keyed UNION ALL SELECT source_file, 'mta_tax' AS column_name, mta_tax AS raw_value, CASE WHEN CAST(mta_tax AS VARCHAR) IN ('nan', '-nan') THEN 'nan' WHEN mta_tax IS NOT NULL AND m_mta_tax IS NULL THEN 'overflow' END AS problem FROM keyed UNION ALL SELECT source_file, 'tip_amount' AS column_name, tip_amount AS raw_value, CASE WHEN CAST(tip_amount AS VARCHAR) IN ('nan', '-nan') THEN 'nan' WHEN tip_amount IS NOT NULL AND m_tip_amount IS NULL THEN 'overflow' END AS problem FROM keyed UNION ALL SELECT source_file, 'tolls_amount' AS column_name, tolls_amount AS raw_value, CASE WHEN CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan') THEN 'nan' WHEN tolls_amount IS NOT NULL AND m_tolls_amount IS NULL THEN 'overflow' END AS problem FROM keyed UNION ALL SELECT source_file, 'improvement_surcharge' AS column_name, improvement_surcharge AS raw_value, CASE WHEN CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan') THEN 'nan' WHEN improvement_surcharge IS NOT NULL AND m_improvement_surcharge IS NULL THEN 'overflow' END AS problem FROM keyed UNION ALL SELECT source_file, 'total_amount' AS column_name, total_amount AS raw_value, CASE WHEN CAST(total_amount AS VARCHAR) IN ('nan', '-nan') THEN 'nan' WHEN total_amount IS NOT NULL AND m_total_amount IS NULL THEN 'overflow' END AS problem FROM keyed UNION ALL SELECT source_file, 'congestion_surcharge' AS column_name, congestion_surcharge AS raw_value, CASE WHEN CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan') THEN 'nan' WHEN congestion_surcharge IS NOT NULL AND m_congestion_surcharge IS NULL THEN 'overflow' END AS problem FROM keyed UNION ALL SELECT source_file, 'airport_fee' AS column_name, airport_fee AS raw_value, CASE WHEN CAST(airport_fee AS VARCHAR) IN ('nan', '-nan') THEN 'nan' WHEN airport_fee IS NOT NULL AND m_airport_fee IS NULL THEN 'overflow' END AS problem FROM keyed) WHERE problem IS NOT NULL
