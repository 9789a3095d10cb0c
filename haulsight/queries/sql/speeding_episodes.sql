SELECT id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS alerts, max(speed) AS top_speed
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY timestamp) AS episode
    FROM (
        SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) + INTERVAL 60 SECOND AS opens
        FROM log_steps
        WHERE speed > 40))
GROUP BY id, episode
