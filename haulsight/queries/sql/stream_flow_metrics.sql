SELECT time_bucket(INTERVAL 1 MINUTE, publish_time) AS minute_start,
       sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
       sum(if(reason IS NULL, 0, deliveries))::BIGINT AS rejected,
       sum(payload_bytes * deliveries)::BIGINT AS payload_bytes,
       max(epoch_us(publish_time) // 1000000 - if(reason IS NULL, epoch_seconds, NULL)) AS max_delay_seconds
FROM checked_messages
GROUP BY minute_start
