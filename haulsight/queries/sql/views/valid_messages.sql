SELECT message_id, publish_time, deliveries, id, epoch_seconds, lon, lat, fuel_level,
       make_timestamptz(epoch_seconds * 1000000) AS timestamp,
       'POINT(' || lon || ' ' || lat || ')' AS location
FROM checked_messages
WHERE reason IS NULL
