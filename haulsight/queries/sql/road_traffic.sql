WITH corners AS (
    SELECT road_id, place, split_part(pair, ' ', 1)::DOUBLE AS lon, split_part(pair, ' ', 2)::DOUBLE AS lat
    FROM (
        SELECT road_id, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place
        FROM (
            SELECT road_id, string_split(centre_line[12:-2], ', ') AS pairs
            FROM road_surveys
            WHERE regexp_full_match(centre_line, replace(
                'LINESTRING\(# #(, # #)+\)', '#', '-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'))))
    QUALIFY bool_and(abs(lon) <= 180 AND abs(lat) <= 90) OVER (PARTITION BY road_id)),
-- Angles are in radians from here on. Each arc has its length and the bearing at which it sets out.
arcs AS MATERIALIZED (
    SELECT a.road_id, radians(a.lon) AS x1, radians(a.lat) AS y1, radians(b.lon) AS x2, radians(b.lat) AS y2,
           2 * asin(sqrt(pow(sin((y2 - y1) / 2), 2) + cos(y1) * cos(y2) * pow(sin((x2 - x1) / 2), 2))) AS angle,
           atan2(sin(x2 - x1) * cos(y2), sin(y2 - y1) + 2 * sin(y1) * cos(y2) * pow(sin((x2 - x1) / 2), 2)) AS bearing,
           y1 - angle - 5e-6 AS south, y1 + angle + 5e-6 AS north
    FROM corners AS a JOIN corners AS b ON b.road_id = a.road_id AND b.place = a.place + 1),
points AS MATERIALIZED (SELECT log_id, radians(lon) AS x, radians(lat) AS y FROM track_steps),
offsets AS (
    SELECT log_id, road_id,
           2 * asin(least(1, sqrt(pow(sin((y - y1) / 2), 2) + cos(y1) * cos(y) * pow(sin((x - x1) / 2), 2)))) AS d1,
           2 * asin(least(1, sqrt(pow(sin((y - y2) / 2), 2) + cos(y2) * cos(y) * pow(sin((x - x2) / 2), 2)))) AS d2,
           atan2(sin(x - x1) * cos(y), sin(y - y1) + 2 * sin(y1) * cos(y) * pow(sin((x - x1) / 2), 2)) - bearing AS turn,
           6371010 * CASE WHEN angle > 0 AND atan2(sin(d1) * cos(turn), cos(d1)) BETWEEN 0 AND angle
                          THEN abs(asin(sin(d1) * sin(turn))) ELSE least(d1, d2) END AS off
    FROM points JOIN arcs ON y BETWEEN south AND north),
nearest AS (
    SELECT log_id, min(road_id) AS road_id
    FROM (FROM offsets WHERE off <= 25 QUALIFY off <= min(off) OVER (PARTITION BY log_id) + 0.001)
    GROUP BY log_id),
on_roads AS (
    SELECT road_id, id, metres, seconds,
           counted AND speed >= 0.5 AND road_id = lag(road_id) OVER (PARTITION BY id ORDER BY timestamp) AS driven
    FROM track_steps LEFT JOIN nearest USING (log_id))
SELECT road_id, site, closed, length_metres, count(id) AS readings, count(DISTINCT id) AS machines,
       coalesce(sum(metres) FILTER (driven), 0) AS driven_metres,
       sum(metres) FILTER (driven) / sum(seconds) FILTER (driven) AS mean_speed
FROM road_surveys
JOIN (SELECT road_id, 6371010 * sum(angle) AS length_metres FROM arcs GROUP BY road_id) USING (road_id)
LEFT JOIN on_roads USING (road_id)
GROUP BY ALL
