SELECT id, day,
       sum(if(speed >= 0.5, seconds, 0))::BIGINT AS moving_seconds,
       sum(if(speed < 0.5, seconds, 0))::BIGINT AS idle_seconds,
       sum(if(speed >= 0.5, metres, 0)) AS moving_metres,
       moving_seconds / (moving_seconds + idle_seconds) AS utilization
FROM track_steps
WHERE counted
GROUP BY id, day
