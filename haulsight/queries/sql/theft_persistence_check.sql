SELECT alert.log_id, alert.id, alert.timestamp, alert.fuel_diff,
       count(later.log_id) AS followers, max(later.fuel_level) AS best_level,
       CASE WHEN followers = 0 THEN 'unknown'
            WHEN best_level - alert.previous_level < -10 THEN 'lasting'
            ELSE 'recovered' END AS verdict
FROM theft_alerts AS alert
LEFT JOIN (SELECT * FROM iot_log WHERE isfinite(fuel_level)) AS later
    ON later.id = alert.id
    AND later.timestamp > alert.timestamp AND later.timestamp <= alert.timestamp + INTERVAL 120 SECOND
GROUP BY alert.log_id, alert.id, alert.timestamp, alert.fuel_diff, alert.previous_level
