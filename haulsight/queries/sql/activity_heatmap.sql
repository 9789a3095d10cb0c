SELECT cells_per_degree, floor(lon * cells_per_degree)::INT AS cell_x, floor(lat * cells_per_degree)::INT AS cell_y,
       count(*) AS readings, count(DISTINCT id) AS machines, max(timestamp) AS last_seen
FROM (SELECT *, unnest([1, 16, 256]) AS cells_per_degree FROM located_log WHERE lon IS NOT NULL)
GROUP BY ALL
