WITH positions AS (
    SELECT id, time_bucket(INTERVAL 30 SECOND, timestamp) AS window_start, lon, lat
    FROM stamped_log
    WHERE lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, window_start ORDER BY timestamp DESC, log_id DESC) = 1)
SELECT id, window_start, count(*) AS neighbours, min(metres) AS nearest_metres
FROM (
    SELECT one.id, one.window_start,
           2 * 6371010 * asin(sqrt(pow(sin(radians(other.lat - one.lat) / 2), 2)
               + cos(radians(one.lat)) * cos(radians(other.lat))
               * pow(sin(radians(other.lon - one.lon) / 2), 2))) AS metres
    FROM positions AS one JOIN positions AS other ON one.window_start = other.window_start AND one.id != other.id)
WHERE metres <= 25
GROUP BY id, window_start
