SELECT message_id, id, timestamp, fuel_diff AS arrival_diff,
       fuel_level - lag(fuel_level) OVER (PARTITION BY id ORDER BY timestamp, publish_time, message_id) AS event_diff,
       CASE WHEN arrival_diff < -10 AND event_diff < -10 THEN 'both'
            WHEN arrival_diff < -10 THEN 'arrival_only'
            WHEN event_diff < -10 THEN 'event_only' END AS verdict
FROM arrival_changes
QUALIFY verdict IS NOT NULL
