SELECT log_id, load_day AS run_day, id, timestamp, fuel_level,
       fuel_level - lag(fuel_level) OVER w AS fuel_diff, lag(day) OVER w < day AS carried
FROM stamped_log
WHERE day = load_day
WINDOW w AS (PARTITION BY id ORDER BY timestamp, log_id)
QUALIFY fuel_diff < -10 AND isfinite(fuel_level) AND isfinite(lag(fuel_level) OVER w)
