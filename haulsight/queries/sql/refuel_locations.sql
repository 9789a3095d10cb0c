SELECT id, ended_at, added, location, zone_id, site, dip_recovery,
       CASE WHEN dip_recovery THEN NULL WHEN zone_id IS NOT NULL THEN true WHEN watched THEN false END AS at_bay
FROM (
    SELECT event.id, ended_at, added, event.location, min(bay.zone_id) AS zone_id,
           count(*) FILTER (timestamp = started_at AND change < -10 AND level_after - previous_level <= 10) > 0
               AS dip_recovery,
           count(lon) > 0 AND max(floor(gap)) FILTER (timestamp > started_at) <= 300 AS watched
    FROM refuel_events AS event
    JOIN gauge_steps AS step ON step.id = event.id AND timestamp BETWEEN started_at AND ended_at
    LEFT JOIN (SELECT * FROM log_zones WHERE kind = 'fuel') AS bay USING (log_id)
    GROUP BY ALL)
LEFT JOIN work_zones USING (zone_id)
