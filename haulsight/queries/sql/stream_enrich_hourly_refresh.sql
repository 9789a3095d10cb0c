SELECT message_id, message.id, timestamp, fuel_level, snapshot_at, type, brand, built AS year
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, publish_time) AS snapshot_at FROM valid_deliveries) AS message
ASOF LEFT JOIN register_states AS state ON state.id = message.id AND epoch_us(snapshot_at) >= since
