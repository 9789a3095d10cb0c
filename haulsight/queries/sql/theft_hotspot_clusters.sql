WITH RECURSIVE links AS (
    SELECT one.log_id, other.log_id AS other_log_id
    FROM theft_alerts AS one JOIN theft_alerts AS other ON other.lat BETWEEN one.lat - 0.001 AND one.lat + 0.001
    WHERE 2 * 6371010 * asin(sqrt(pow(sin(radians(other.lat - one.lat) / 2), 2)
              + cos(radians(one.lat)) * cos(radians(other.lat))
              * pow(sin(radians(other.lon - one.lon) / 2), 2))) <= 100),
labels(log_id, hotspot_id) USING KEY (log_id) AS (
    SELECT log_id, min(other_log_id) FROM links GROUP BY log_id
    UNION ALL
    SELECT other_log_id, min(labels.hotspot_id)
    FROM labels JOIN links USING (log_id) JOIN recurring.labels AS known ON known.log_id = other_log_id
    WHERE labels.hotspot_id < known.hotspot_id
    GROUP BY other_log_id)
SELECT log_id, id, hotspot_id,
       count(*) OVER hotspot AS hotspot_alerts, count(DISTINCT id) OVER hotspot AS hotspot_machines
FROM theft_alerts JOIN labels USING (log_id)
WINDOW hotspot AS (PARTITION BY hotspot_id)
