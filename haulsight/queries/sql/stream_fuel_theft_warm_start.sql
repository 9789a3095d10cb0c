SELECT message_id, id, timestamp, fuel_level,
       (fuel_level - lag(fuel_level) OVER w) * if(timestamp < lag(timestamp) OVER w, -1, 1) AS fuel_diff,
       lag(message_id) OVER w IS NULL AS from_log
FROM (
    SELECT * FROM valid_messages
    UNION ALL BY NAME
    SELECT id, timestamp, fuel_level
    FROM stamped_log
    WHERE isfinite(fuel_level)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, log_id DESC) = 1)
WINDOW w AS (PARTITION BY id ORDER BY publish_time NULLS FIRST, message_id)
QUALIFY fuel_diff < -10
