SELECT id, zone_id, min(timestamp) AS entered_at, max(timestamp) AS last_seen_at, kind,
       (epoch_us(last_seen_at) - epoch_us(entered_at)) // 1000000 AS seconds, count(*) AS readings
FROM (
    SELECT *, position - row_number() OVER w AS rows_outside,
           count(*) FILTER (timestamp > previous_at + INTERVAL 300 SECOND) OVER w AS gaps
    FROM track_steps JOIN log_zones USING (log_id)
    WINDOW w AS (PARTITION BY id, zone_id ORDER BY timestamp))
GROUP BY id, zone_id, kind, rows_outside, gaps
