WITH swapped AS MATERIALIZED (
    SELECT log_id, id, timestamp, location AS stored_location,
           regexp_extract(
               location,
               replace('^POINT\((#) (#)\)$', '#', '-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'),
               ['lat', 'lon']) AS parts,
           TRY_CAST(struct_extract(parts, 'lon') AS DOUBLE) AS lon,
           TRY_CAST(struct_extract(parts, 'lat') AS DOUBLE) AS lat
    FROM iot_log),
on_site AS (
    SELECT log_id, zone_id, site
    FROM swapped
    JOIN valid_zones ON kind = 'lease' AND lon BETWEEN west AND east AND lat BETWEEN south AND north
    JOIN zone_edges USING (zone_id)
    WHERE lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > lat) != (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1
        OR bool_or((x2 - x1) * (lat - y1) = (lon - x1) * (y2 - y1) AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)))
SELECT log_id, id, timestamp, stored_location,
       'POINT(' || struct_extract(parts, 'lon') || ' ' || struct_extract(parts, 'lat') || ')' AS location, site
FROM swapped JOIN on_site USING (log_id)
WHERE log_id NOT IN (SELECT log_id FROM log_zones WHERE kind = 'lease')
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY zone_id) = 1
