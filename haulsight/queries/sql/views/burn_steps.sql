-- The steps of ordinary consumption.
SELECT *,
       lag(timestamp) OVER w AS previous_at,
       lag(lon) OVER w AS lon0,
       lag(lat) OVER w AS lat0,
       lag(fuel_level) OVER w - fuel_level AS burn,
       (epoch_us(timestamp) - epoch_us(previous_at)) // 1000000 AS seconds,
       2 * 6371010 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat))
           * pow(sin(radians(lon - lon0) / 2), 2))) AS metres,
       seconds / 3600 AS hours,
       metres / 1000 AS km
FROM stamped_log
WHERE lon IS NOT NULL AND isfinite(fuel_level)
WINDOW w AS (PARTITION BY id ORDER BY timestamp, log_id)
QUALIFY seconds BETWEEN 1 AND 300 AND metres / seconds <= 100 AND burn BETWEEN 0 AND 10
