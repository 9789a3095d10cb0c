SELECT log_id, id, timestamp, first_value(timestamp) OVER recent AS baseline_at,
       fuel_level - first_value(fuel_level) OVER recent AS fuel_diff
FROM gauge_steps
WINDOW recent AS (PARTITION BY id ORDER BY epoch_us(timestamp) RANGE 300000000 PRECEDING)
QUALIFY fuel_diff < -10 AND list_min((list(change) OVER recent)[2:]) >= -10
