SELECT id, window_start, window_start + INTERVAL 300 SECOND AS window_end,
       count(*) AS messages, min(fuel_level) AS min_fuel, max(fuel_level) AS max_fuel
FROM (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, timestamp) - to_minutes(unnest([0, 1, 2, 3, 4])) AS window_start
    FROM valid_messages)
GROUP BY id, window_start
HAVING messages >= 4 AND max_fuel < 30
