SELECT message_id, id, publish_time AS last_heard, publish_time + INTERVAL 1800 SECOND AS alert_at, fuel_level
FROM valid_messages
QUALIFY alert_at < coalesce(
    lead(publish_time) OVER (PARTITION BY id ORDER BY publish_time, message_id), max(publish_time) OVER ())
