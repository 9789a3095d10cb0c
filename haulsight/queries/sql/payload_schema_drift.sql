SELECT member, json_type, count(*) AS messages, min(publish_time) AS first_seen, max(publish_time) AS last_seen,
       member IN ('timestamp', 'id', 'x', 'y', 'fuel_level') AS declared
FROM message_members
GROUP BY member, json_type
