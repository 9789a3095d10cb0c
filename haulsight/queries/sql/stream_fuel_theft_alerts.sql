SELECT message_id, id, timestamp, lon, lat, location, fuel_level, fuel_diff FROM arrival_changes WHERE fuel_diff < -10
