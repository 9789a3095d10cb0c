SELECT zone_id, unnest(xs[:-2]) AS x1, unnest(ys[:-2]) AS y1, unnest(xs[2:]) AS x2, unnest(ys[2:]) AS y2
FROM valid_zones
