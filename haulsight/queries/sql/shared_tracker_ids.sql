SELECT id, count(*) AS instants, count(*) FILTER (metres > 200) AS contested,
       min(timestamp) FILTER (metres > 200) AS first_contested_at,
       max(timestamp) FILTER (metres > 200) AS last_contested_at,
       max(metres) AS widest_metres
FROM (
    SELECT id, timestamp, sqrt(pow(max(x) - min(x), 2) + pow(max(y) - min(y), 2) + pow(max(z) - min(z), 2)) AS metres
    FROM (
        SELECT id, timestamp,
               cos(radians(lat)) * 6371010 * cos(radians(lon)) AS x,
               cos(radians(lat)) * 6371010 * sin(radians(lon)) AS y,
               sin(radians(lat)) * 6371010 AS z
        FROM stamped_log
        WHERE lon != 0 OR lat != 0)
    GROUP BY id, timestamp)
GROUP BY id
HAVING contested >= 3
