SELECT theft.message_id AS theft_message_id, theft.id, theft.timestamp AS theft_at, theft.fuel_diff,
       fast.message_id AS speeding_message_id, fast.timestamp AS speeding_at, fast.speed
FROM forward_steps AS theft
JOIN forward_steps AS fast ON fast.id = theft.id AND fast.epoch_seconds - theft.epoch_seconds BETWEEN 1 AND 1800
WHERE theft.fuel_diff < -10 AND fast.speed > 40
QUALIFY row_number() OVER (PARTITION BY theft.message_id ORDER BY fast.timestamp) = 1
