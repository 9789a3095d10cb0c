SELECT message_id, (publish_time AT TIME ZONE 'UTC')::DATE AS publish_day, deliveries, id, timestamp,
       strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS timestamp_text,
       lon, lat, location, fuel_level
FROM valid_messages
