SELECT message_id, id, timestamp, fuel_level, lon, lat, location, type, brand, built AS year
FROM valid_deliveries LEFT JOIN first_entries USING (id)
