SELECT id, min(previous_at) AS started_at, max(timestamp) AS ended_at, sum(seconds)::BIGINT AS seconds,
       first(previous_location ORDER BY timestamp) AS location,
       first(if(isfinite(previous_level), previous_level, NULL) ORDER BY timestamp)
           - last(if(isfinite(fuel_level), fuel_level, NULL) ORDER BY timestamp) AS fuel_used
FROM (
    SELECT *, position - row_number() OVER (PARTITION BY id ORDER BY timestamp) AS run
    FROM track_steps
    WHERE counted AND speed < 0.5)
GROUP BY id, run
HAVING sum(seconds) >= 180
