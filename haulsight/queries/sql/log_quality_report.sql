SELECT load_day, count(*) AS readings, count(DISTINCT id) AS machines,
       count(*) FILTER (id IS NULL) AS no_id,
       count(*) FILTER (timestamp IS NULL) AS no_timestamp,
       count(*) FILTER ((fuel_level BETWEEN 0 AND 100) IS NOT TRUE) AS bad_fuel,
       count(*) FILTER (lon IS NULL) AS bad_location,
       count(*) FILTER (timestamp > loaded_at) AS ahead,
       count(*) FILTER (loaded_at > timestamp + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (type IS NULL AND brand IS NULL AND year IS NULL) AS unenriched,
       count(*) FILTER (id IS NOT NULL AND timestamp IS NOT NULL AND log_id > first_log_id) AS same_instant
FROM (SELECT *, min(log_id) OVER (PARTITION BY id, timestamp) AS first_log_id FROM located_log)
GROUP BY load_day
