SELECT log_id, (row_number() OVER (PARTITION BY log_id ORDER BY min(distance), witness_id))::INT AS place,
       id, witness_id, min(distance) AS metres
FROM (
    SELECT alert.log_id, alert.id, other.id AS witness_id,
           2 * 6371010 * asin(sqrt(pow(sin(radians(other.lat - alert.lat) / 2), 2)
               + cos(radians(alert.lat)) * cos(radians(other.lat))
               * pow(sin(radians(other.lon - alert.lon) / 2), 2))) AS distance
    FROM theft_alerts AS alert
    JOIN stamped_log AS other
        ON other.timestamp BETWEEN alert.timestamp - INTERVAL 300 SECOND AND alert.timestamp + INTERVAL 300 SECOND)
WHERE witness_id != id AND distance <= 200
GROUP BY log_id, id, witness_id
QUALIFY place <= 3
