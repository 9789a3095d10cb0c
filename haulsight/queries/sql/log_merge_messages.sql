SELECT 'log' AS source, log_id AS source_id, id, timestamp, lon, lat, fuel_level, type, brand, year
FROM located_log
UNION ALL
SELECT 'message', message_id, id, timestamp, lon, lat, fuel_level, type, brand, built
FROM valid_messages
ANTI JOIN located_log USING (id, timestamp, lon, lat, fuel_level)
LEFT JOIN first_entries USING (id)
QUALIFY row_number() OVER (PARTITION BY id, timestamp, lon, lat, fuel_level ORDER BY publish_time, message_id) = 1
