WITH seen AS (
    SELECT 1 AS refresh, * FROM located_log WHERE load_day < DATE '2024-01-12'
    UNION ALL
    SELECT 2, * FROM located_log),
steps AS (
    SELECT *, lag(fuel_level) OVER w AS previous_level, lag(lon) OVER w AS lon0, lag(lat) OVER w AS lat0,
           (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) // 1000000 AS seconds
    FROM seen
    WHERE id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY refresh, id ORDER BY timestamp, log_id))
SELECT refresh, table_name, day, count(*) AS row_count, count(DISTINCT id) AS machines,
       min(log_id) AS min_log_id, max(log_id) AS max_log_id
FROM (
    SELECT refresh, 'iot_log' AS table_name, day, id, log_id FROM seen
    UNION ALL
    SELECT refresh, 'fuel_theft', day, id, log_id FROM steps
    WHERE isfinite(fuel_level) AND isfinite(previous_level) AND fuel_level - previous_level < -10
    UNION ALL
    SELECT refresh, 'speeding', day, id, log_id FROM steps
    WHERE 2 * 6371010 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
        + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2))) / nullif(seconds, 0) > 40)
GROUP BY ALL
