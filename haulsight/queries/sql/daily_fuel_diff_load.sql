SELECT run_day, log_id, timestamp, id, location, fuel_level,
       lag(fuel_level) OVER (PARTITION BY run_day, id ORDER BY timestamp, log_id) - fuel_level AS fuel_diff
FROM run_days JOIN stamped_log ON load_day <= run_day AND day >= run_day
