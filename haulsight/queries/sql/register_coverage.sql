SELECT id, count(*) FILTER (source = 'register') AS register_rows, count(*) FILTER (source = 'log') AS log_rows,
       count(*) FILTER (source = 'message') AS messages, max(heard_at) AS last_heard,
       CASE WHEN register_rows = 0 THEN 'unregistered'
            WHEN log_rows = 0 AND messages = 0 THEN 'silent'
            ELSE 'reporting' END AS status
FROM (
    SELECT id, 'register' AS source, NULL AS heard_at FROM equipment
    UNION ALL SELECT id, 'log', loaded_at FROM iot_log
    UNION ALL SELECT id, 'message', publish_time FROM valid_messages)
WHERE id IS NOT NULL
GROUP BY id
