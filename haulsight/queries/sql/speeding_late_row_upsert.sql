WITH recomputed AS (
    SELECT run_day, log_id, id, timestamp,
           lag(log_id) OVER w AS previous_log_id,
           lag(timestamp) OVER w AS previous_at,
           lag(lon) OVER w AS lon0,
           lag(lat) OVER w AS lat0,
           (epoch_us(timestamp) - epoch_us(previous_at)) // 1000000 AS seconds,
           2 * 6371010 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
               + cos(radians(lat0)) * cos(radians(lat))
               * pow(sin(radians(lon - lon0) / 2), 2)))
               / nullif(seconds, 0) AS new_speed,
           coalesce(new_speed > 40, false) AS is_alert
    FROM run_days JOIN stamped_log ON load_day <= run_day
    WINDOW w AS (PARTITION BY run_day, id ORDER BY timestamp, log_id))
SELECT run_day, log_id,
       CASE WHEN NOT lag(is_alert, 1, false) OVER runs THEN if(is_alert, 'insert', NULL)
            WHEN NOT is_alert THEN 'delete'
            WHEN previous_log_id != lag(previous_log_id) OVER runs THEN 'update' END AS action,
       id, timestamp, if(is_alert, new_speed, NULL) AS speed
FROM recomputed
WINDOW runs AS (PARTITION BY log_id ORDER BY run_day)
QUALIFY action IS NOT NULL
