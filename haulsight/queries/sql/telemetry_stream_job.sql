SELECT 'iot_log' AS sink, message_id, id, timestamp, fuel_level, type, brand, built AS year
FROM valid_deliveries LEFT JOIN first_entries USING (id)
UNION ALL BY NAME
SELECT 'fuel_theft' AS sink, message_id, id, timestamp, fuel_level, fuel_diff
FROM arrival_changes
WHERE fuel_diff < -10
UNION ALL BY NAME
SELECT 'quarantine' AS sink, message_id
FROM gps_messages ANTI JOIN valid_messages USING (message_id)
