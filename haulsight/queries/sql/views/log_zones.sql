-- The zones that each log row is inside.
WITH candidates AS MATERIALIZED (
    SELECT log_id, lon, lat, zone_id, kind, speed_limit
    FROM located_log JOIN valid_zones ON lon BETWEEN west AND east AND lat BETWEEN south AND north)
SELECT log_id, zone_id, kind, speed_limit
FROM candidates JOIN zone_edges USING (zone_id)
WHERE lat BETWEEN least(y1, y2) AND greatest(y1, y2)
GROUP BY ALL
HAVING count(*) FILTER ((y1 > lat) != (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1
    OR bool_or((x2 - x1) * (lat - y1) = (lon - x1) * (y2 - y1) AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
