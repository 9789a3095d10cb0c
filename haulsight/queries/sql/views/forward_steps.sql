-- The messages that move their machine's clock forward, beside the one before.
SELECT *,
       lag(lon) OVER w AS lon0,
       lag(lat) OVER w AS lat0,
       lag(message_id) OVER w AS previous_message_id,
       fuel_level - lag(fuel_level) OVER w AS fuel_diff,
       2 * 6371010 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat))
           * pow(sin(radians(lon - lon0) / 2), 2)))
           / (epoch_seconds - lag(epoch_seconds) OVER w) AS speed
FROM (
    SELECT * FROM valid_messages WHERE timestamp <= publish_time
    QUALIFY epoch_seconds > coalesce(max(epoch_seconds) OVER (
        PARTITION BY id ORDER BY publish_time, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1))
WINDOW w AS (PARTITION BY id ORDER BY timestamp)
