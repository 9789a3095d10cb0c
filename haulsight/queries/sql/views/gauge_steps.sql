-- Each machine's possible levels, the lowest log_id per instant, beside the one before.
SELECT *,
       row_number() OVER w AS position,
       lag(timestamp) OVER w AS previous_at,
       lag(fuel_level) OVER w AS previous_level,
       fuel_level - previous_level AS change,
       (epoch_us(timestamp) - epoch_us(previous_at)) / 1e6 AS gap
FROM (
    SELECT * FROM stamped_log WHERE fuel_level BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY log_id) = 1)
WINDOW w AS (PARTITION BY id ORDER BY timestamp)
