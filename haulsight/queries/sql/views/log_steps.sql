-- Every row of a machine beside the one before it.
SELECT *,
       lag(log_id) OVER w AS previous_log_id,
       lag(timestamp) OVER w AS previous_at,
       lag(fuel_level) OVER w AS previous_level,
       lag(lon) OVER w AS lon0,
       lag(lat) OVER w AS lat0,
       (epoch_us(timestamp) - epoch_us(previous_at)) // 1000000 AS seconds,
       2 * 6371010 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat))
           * pow(sin(radians(lon - lon0) / 2), 2))) AS metres,
       metres / nullif(seconds, 0) AS speed,
       CASE WHEN isfinite(fuel_level) AND isfinite(previous_level)
            THEN fuel_level - previous_level END AS fuel_diff
FROM stamped_log
WINDOW w AS (PARTITION BY id ORDER BY timestamp, log_id)
