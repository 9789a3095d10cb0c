-- Each valid message with its change of level against the one that arrived before it.
SELECT *,
       (fuel_level - lag(fuel_level) OVER w) * if(timestamp < lag(timestamp) OVER w, -1, 1) AS fuel_diff
FROM valid_messages
WINDOW w AS (PARTITION BY id ORDER BY publish_time, message_id)
