SELECT message_id, if(publish_time < TIMESTAMPTZ '2024-01-16 12:00:00+00', 1, 2) AS run,
       id, timestamp, fuel_level, fuel_diff
FROM arrival_changes
