SELECT table_name, id, retired_at,
       count(*) FILTER (retired_at IS NULL) AS live_rows, count(retired_at) AS archived_rows
FROM (
    SELECT 'iot_log' AS table_name, id FROM iot_log
    UNION ALL
    SELECT 'gps_messages', id FROM gps_messages LEFT JOIN valid_messages USING (message_id)
    UNION ALL
    SELECT 'theft_reviews', id FROM theft_reviews LEFT JOIN iot_log USING (log_id))
LEFT JOIN (
    SELECT id, max(changed_at) AS retired_at
    FROM equipment_updates
    GROUP BY id
    HAVING arg_max(removed, (changed_at, update_id))) USING (id)
GROUP BY ALL
