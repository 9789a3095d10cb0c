SELECT id, message_id, timestamp, lon, lat, fuel_level
FROM valid_messages
WHERE timestamp <= publish_time
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, publish_time DESC, message_id DESC) = 1
