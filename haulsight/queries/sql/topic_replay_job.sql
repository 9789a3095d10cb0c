SELECT log_id, 'equipment-gps' AS topic, id::VARCHAR AS record_key, loaded_at AS publish_time, portion, id,
       to_timestamp(epoch_second) AS timestamp, lon, lat, fuel_level,
       (fuel_level - lag(fuel_level) OVER w) * if(epoch_second < lag(epoch_second) OVER w, -1, 1) AS fuel_diff
FROM (
    SELECT log_id, loaded_at, id, lon, lat, fuel_level, floor(epoch(timestamp)) AS epoch_second,
           (1 + (row_number() OVER (ORDER BY loaded_at, log_id) - 1) // greatest(500, (count(*) OVER () + 2) // 3))::INT
               AS portion
    FROM stamped_log
    WHERE lon IS NOT NULL AND isfinite(fuel_level))
WHERE epoch_second BETWEEN 0 AND 253402300799
WINDOW w AS (PARTITION BY id ORDER BY loaded_at, log_id)
