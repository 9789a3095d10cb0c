SELECT grouping(type, hour_of_day, after_silence)::INT AS left_out, type, hour_of_day, after_silence,
       count(*) AS alerts, count(DISTINCT id) AS machines, sum(-fuel_diff) AS fuel_lost
FROM (
    SELECT *, hour(timestamp AT TIME ZONE 'UTC')::INT AS hour_of_day,
           timestamp > previous_at + INTERVAL 300 SECOND AS after_silence
    FROM theft_alerts)
GROUP BY CUBE (type, hour_of_day, after_silence)
HAVING alerts > 0
