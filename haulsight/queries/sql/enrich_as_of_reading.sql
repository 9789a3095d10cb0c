SELECT message_id, message.id, timestamp, update_id, type, brand, built AS year
FROM valid_messages AS message
ASOF LEFT JOIN register_states AS state ON state.id = message.id AND epoch_us(timestamp) >= since
