SELECT log_id, id, timestamp, speed, zone_id, speed_limit
FROM log_steps JOIN log_zones USING (log_id)
WHERE isfinite(speed_limit)
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY speed_limit, zone_id) = 1 AND speed > speed_limit
