SELECT id, time_bucket(INTERVAL 30 SECOND, timestamp) AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end, sum(deliveries)::BIGINT AS readings,
       min(fuel_level) AS min_fuel, max(fuel_level) AS max_fuel,
       last(fuel_level ORDER BY timestamp, publish_time, message_id) AS last_fuel
FROM valid_messages
GROUP BY id, window_start
