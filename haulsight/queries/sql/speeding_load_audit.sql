SELECT log_id, id, timestamp, 'missed' AS finding, speed
FROM log_steps
WHERE speed > 40 AND log_id NOT IN (SELECT log_id FROM watermark_alerts)
UNION ALL
SELECT log_id, id, timestamp, 'spurious', speed
FROM watermark_alerts
WHERE log_id NOT IN (SELECT log_id FROM log_steps WHERE speed > 40)
