SELECT id, timestamp AS level_at, fuel_level, burn_per_hour, fuel_level / burn_per_hour AS hours_left
FROM stamped_log
LEFT JOIN (SELECT id, nullif(sum(burn) / sum(hours), 0) AS burn_per_hour FROM burn_steps GROUP BY id) USING (id)
WHERE fuel_level BETWEEN 0 AND 100 AND timestamp <= loaded_at
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, log_id DESC) = 1
