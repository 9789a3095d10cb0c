SELECT message_id, id, timestamp, fuel_level,
       fuel_level - lag(fuel_level) OVER (PARTITION BY id ORDER BY timestamp, publish_time, message_id) AS fuel_diff
FROM valid_messages
WHERE epoch_us(publish_time) - epoch_us(timestamp) BETWEEN 0 AND 600000000
QUALIFY fuel_diff < -10
