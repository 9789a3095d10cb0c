SELECT zone_id, site, kind, make_timestamptz(floor(minute / 60)::BIGINT * 3600000000) AS hour_start,
       count(*) AS busy_minutes, sum(machines)::BIGINT AS machine_minutes, max(machines) AS peak_machines
FROM (
    SELECT zone_id, floor(epoch(timestamp) / 60) AS minute, count(DISTINCT id) AS machines
    FROM stamped_log JOIN log_zones USING (log_id)
    GROUP BY ALL)
JOIN work_zones USING (zone_id)
WHERE kind IN ('load', 'dump', 'fuel')
GROUP BY ALL
