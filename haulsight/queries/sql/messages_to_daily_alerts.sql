SELECT kind, message_id, id, timestamp, type, value
FROM (
    SELECT 'fuel_theft' AS kind, message_id, id, timestamp, fuel_diff AS value
    FROM arrival_changes
    WHERE fuel_diff < -10
    UNION ALL BY NAME
    SELECT 'speeding' AS kind, message_id, id, timestamp, lag(lon) OVER w AS lon0, lag(lat) OVER w AS lat0,
           2 * 6371010 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
               + cos(radians(lat0)) * cos(radians(lat))
               * pow(sin(radians(lon - lon0) / 2), 2)))
               / nullif(epoch_seconds - lag(epoch_seconds) OVER w, 0) AS value
    FROM valid_messages
    WINDOW w AS (PARTITION BY id ORDER BY timestamp, message_id)
    QUALIFY value > 40)
LEFT JOIN first_entries USING (id)
