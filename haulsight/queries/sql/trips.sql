SELECT id, min(previous_at) AS started_at, max(timestamp) AS ended_at,
       first(previous_location ORDER BY timestamp) AS start_location,
       last(location ORDER BY timestamp) AS end_location,
       count(*) AS moving_steps, sum(metres) AS metres, max(speed) AS top_speed
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY timestamp) AS trip
    FROM (
        SELECT *, previous_at > lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) + INTERVAL 120 SECOND AS opens
        FROM track_steps
        WHERE counted AND speed >= 0.5))
GROUP BY id, trip
