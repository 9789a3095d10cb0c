-- The zones with a valid boundary, with their corners and bounding box.
SELECT zone_id, site, kind, speed_limit, xs, ys,
       list_min(xs) AS west, list_max(xs) AS east, list_min(ys) AS south, list_max(ys) AS north
FROM (
    SELECT *,
           [TRY_CAST(split_part(pair, ' ', 1) AS DOUBLE) FOR pair IN string_split(boundary[10:-3], ', ')] AS xs,
           [TRY_CAST(split_part(pair, ' ', 2) AS DOUBLE) FOR pair IN string_split(boundary[10:-3], ', ')] AS ys
    FROM work_zones
    WHERE regexp_full_match(boundary, replace(
        'POLYGON\(\(# #(, # #){3,}\)\)', '#', '-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?')))
WHERE xs[1] = xs[-1] AND ys[1] = ys[-1] AND west >= -180 AND east <= 180 AND south >= -90 AND north <= 90
