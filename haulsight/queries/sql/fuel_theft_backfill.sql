SELECT log_id, id, timestamp, location, fuel_level, fuel_diff FROM theft_alerts
