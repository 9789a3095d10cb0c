WITH RECURSIVE moves AS (
    SELECT log_id, seconds, speed,
           floor(lon * 256)::INT AS cell_x, floor(lat * 256)::INT AS cell_y,
           floor(lon0 * 256)::INT AS from_x, floor(lat0 * 256)::INT AS from_y
    FROM track_steps),
links AS (
    SELECT from_x, from_y, cell_x, cell_y, min(seconds) AS cost
    FROM moves
    WHERE seconds BETWEEN 1 AND 300 AND speed <= 40
    GROUP BY ALL),
best(cell_x, cell_y, seconds) USING KEY (cell_x, cell_y) AS (
    SELECT DISTINCT cell_x, cell_y, 0::BIGINT FROM moves JOIN log_zones USING (log_id) WHERE kind = 'fuel'
    UNION ALL
    SELECT from_x, from_y, min(best.seconds + cost)
    FROM best JOIN links USING (cell_x, cell_y)
    LEFT JOIN recurring.best AS known ON known.cell_x = from_x AND known.cell_y = from_y
    WHERE known.seconds IS NULL OR best.seconds + cost < known.seconds
    GROUP BY from_x, from_y)
SELECT * FROM (SELECT DISTINCT cell_x, cell_y FROM moves) LEFT JOIN best USING (cell_x, cell_y)
