SELECT id, day, first(coalesce(previous_level, fuel_level) ORDER BY timestamp) AS opening,
       sum(if(change > 0, change, 0)) AS added,
       sum(if(change BETWEEN -10 AND 0, abs(change), 0)) AS burned,
       sum(if(change < -10, -change, 0)) AS lost,
       last(fuel_level ORDER BY timestamp) AS closing
FROM gauge_steps
GROUP BY id, day
