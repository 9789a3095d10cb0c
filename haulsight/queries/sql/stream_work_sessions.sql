SELECT id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS messages, min(fuel_level) AS min_fuel, max(fuel_level) AS max_fuel
FROM (
    SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY id ORDER BY timestamp) AS spell
    FROM (
        SELECT *, epoch_seconds - lag(epoch_seconds) OVER (PARTITION BY id ORDER BY timestamp) AS pause
        FROM valid_messages))
GROUP BY id, spell
