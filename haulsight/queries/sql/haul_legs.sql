SELECT id, lag(timestamp) OVER w AS left_at, timestamp AS arrived_at,
       lag(zone_id) OVER w AS load_zone_id, zone_id AS dump_zone_id,
       (epoch_us(arrived_at) - epoch_us(left_at)) // 1000000 AS seconds,
       lag(level) OVER w - level AS fuel_used
FROM (
    SELECT *, if(isfinite(fuel_level), fuel_level, NULL) AS level
    FROM track_steps JOIN log_zones USING (log_id)
    WHERE kind IN ('load', 'dump')
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY zone_id) = 1)
WINDOW w AS (PARTITION BY id ORDER BY timestamp)
QUALIFY kind = 'dump' AND lag(kind) OVER w = 'load' AND arrived_at <= left_at + INTERVAL 3600 SECOND
