WITH alerts AS (SELECT * FROM log_steps WHERE speed > 40),
pairs AS (
    SELECT own.log_id, own.seconds, own.metres, other.seconds AS other_seconds, other.metres AS other_metres,
           other.lon0, other.lat0, own.lon, own.lat
    FROM alerts AS own JOIN log_steps AS other ON other.id = own.id AND other.timestamp = own.previous_at
    WHERE other.speed IS NOT NULL
    UNION ALL
    SELECT own.log_id, own.seconds, own.metres, other.seconds, other.metres, own.lon0, own.lat0, other.lon, other.lat
    FROM alerts AS own JOIN log_steps AS other ON other.id = own.id AND other.previous_at = own.timestamp
    WHERE other.speed IS NOT NULL),
excuses AS (
    SELECT log_id,
           bool_or(other_metres / other_seconds > 40 AND past <= 40 * (seconds + other_seconds)) AS spike,
           bool_or(other_seconds <= 300 AND metres <= 40 * (seconds + shift)
                   AND other_metres <= 40 * (other_seconds - shift)) AS clock
    FROM (
        SELECT *, least((other_seconds - seconds) / 2, 15) AS shift,
               2 * 6371010 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
                   + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2))) AS past
        FROM pairs)
    GROUP BY log_id)
SELECT log_id, id, timestamp, location, seconds, speed,
       CASE WHEN spike THEN 'spike' WHEN clock THEN 'clock' WHEN speed > 100 THEN 'jump' ELSE 'driving' END AS cause
FROM alerts LEFT JOIN excuses USING (log_id)
