SELECT *, count(*) OVER (PARTITION BY id, timestamp, fuel_level, location) AS copies
FROM iot_log
QUALIFY row_number() OVER (PARTITION BY id, timestamp, fuel_level, location ORDER BY loaded_at, log_id) = 1
