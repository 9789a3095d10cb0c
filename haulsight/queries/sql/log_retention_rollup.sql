SELECT id, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start, count(*) AS readings,
       min(fuel_level) FILTER (fuel_level BETWEEN 0 AND 100) AS min_fuel,
       max(fuel_level) FILTER (fuel_level BETWEEN 0 AND 100) AS max_fuel,
       avg(fuel_level) FILTER (fuel_level BETWEEN 0 AND 100) AS mean_fuel,
       last(location ORDER BY timestamp, log_id) FILTER (lon IS NOT NULL) AS last_location
FROM located_log
WHERE day < DATE '2024-01-12'
GROUP BY id, hour_start
