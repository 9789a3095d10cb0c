SELECT id, entry.type, entry.brand, count(*) AS readings,
       count(*) FILTER (fuel_diff < -10) AS thefts,
       coalesce(sum(-fuel_diff) FILTER (fuel_diff < -10), 0) AS fuel_lost,
       count(*) FILTER (speed > 40) AS speedings,
       max(speed) AS top_speed
FROM log_steps LEFT JOIN first_entries AS entry USING (id)
GROUP BY ALL
