SELECT message_id, publish_time, id, timestamp, lon, lat, fuel_level
FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY id, timestamp, lon, lat, fuel_level ORDER BY publish_time, message_id) = 1
