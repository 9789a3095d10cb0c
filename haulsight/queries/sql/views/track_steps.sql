-- Each machine's valid positions, the lowest log_id per instant, beside the one before.
SELECT *,
       row_number() OVER w AS position,
       lag(timestamp) OVER w AS previous_at,
       lag(location) OVER w AS previous_location,
       lag(fuel_level) OVER w AS previous_level,
       lag(lon) OVER w AS lon0,
       lag(lat) OVER w AS lat0,
       (epoch_us(timestamp) - epoch_us(previous_at)) // 1000000 AS seconds,
       2 * 6371010 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat))
           * pow(sin(radians(lon - lon0) / 2), 2))) AS metres,
       metres / nullif(seconds, 0) AS speed,
       coalesce(seconds BETWEEN 1 AND 300 AND speed <= 100, false) AS counted
FROM (
    SELECT * FROM stamped_log WHERE lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY log_id) = 1)
WINDOW w AS (PARTITION BY id ORDER BY timestamp)
