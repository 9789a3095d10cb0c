SELECT message_id, id, timestamp, fuel_level, lon, lat, location, type, brand, built AS year, publish_time,
       (publish_time AT TIME ZONE 'UTC')::DATE AS load_day
FROM valid_deliveries LEFT JOIN first_entries USING (id)
