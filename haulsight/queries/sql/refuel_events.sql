SELECT id, min(previous_at) AS started_at, max(timestamp) AS ended_at,
       min(previous_level) AS level_before, max(fuel_level) AS level_after, level_after - level_before AS added,
       last(location ORDER BY timestamp) AS location
FROM (
    SELECT *, position - row_number() OVER (PARTITION BY id ORDER BY timestamp) AS run
    FROM gauge_steps
    WHERE change > 1)
GROUP BY id, run
HAVING added > 10
