SELECT id, min(timestamp) AS started_at, max(timestamp) AS ended_at, fuel_level, count(*) AS readings
FROM (
    SELECT *, count(*) FILTER (change != 0 OR gap > 300) OVER (PARTITION BY id ORDER BY timestamp) AS run
    FROM gauge_steps)
GROUP BY id, run, fuel_level
HAVING ended_at >= started_at + INTERVAL 600 SECOND
