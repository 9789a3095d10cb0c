WITH RECURSIVE levels AS (
    SELECT log_id, id, timestamp, fuel_level, fuel_level AS smoothed, position
    FROM gauge_steps
    WHERE position = 1 OR gap > 300 OR change > 10
    UNION ALL
    SELECT next.log_id, next.id, next.timestamp, next.fuel_level,
           exp(-gap / 60) * smoothed + (1 - exp(-gap / 60)) * next.fuel_level, next.position
    FROM levels JOIN gauge_steps AS next ON next.id = levels.id AND next.position = levels.position + 1
    WHERE gap <= 300 AND change <= 10)
SELECT log_id, id, timestamp, fuel_level, smoothed FROM levels
