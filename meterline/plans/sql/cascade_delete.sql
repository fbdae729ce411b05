SELECT * FROM fact
WHERE coalesce(id_vendor NOT IN (SELECT key_value FROM deletion_requests WHERE target = 'vendor'), true)
  AND id_zone_pickup NOT IN (SELECT key_value FROM deletion_requests WHERE target = 'zone')
  AND id_zone_dropoff NOT IN (SELECT key_value FROM deletion_requests WHERE target = 'zone')
  AND id_time_pickup NOT IN (SELECT key_value FROM deletion_requests WHERE target = 'time')
  AND id_time_dropoff NOT IN (SELECT key_value FROM deletion_requests WHERE target = 'time')
