SELECT message_id, zone_id, id, timestamp, kind, any_value(direction) AS direction
FROM (
    SELECT step.message_id, zone_id, id, timestamp, kind, 'enter' AS direction
    FROM forward_steps AS step JOIN message_zones AS inside ON inside.message_id = step.message_id
    WHERE previous_message_id IS NOT NULL
    UNION ALL
    SELECT step.message_id, zone_id, id, timestamp, kind, 'exit'
    FROM forward_steps AS step JOIN message_zones AS inside ON inside.message_id = step.previous_message_id)
GROUP BY message_id, zone_id, id, timestamp, kind
HAVING count(*) = 1
