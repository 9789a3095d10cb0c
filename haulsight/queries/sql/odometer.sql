SELECT log_id, id, timestamp,
       (sum(if(counted, seconds, 0)) OVER w)::BIGINT AS operating_seconds,
       sum(if(counted AND speed >= 0.5, metres, 0)) OVER w AS total_metres
FROM track_steps
WINDOW w AS (PARTITION BY id ORDER BY timestamp)
