SELECT id, previous_at AS silent_from, timestamp AS silent_until, seconds, metres, fuel_diff
FROM log_steps
WHERE seconds > 300
