-- The log with lon and lat, both null unless the location is a valid point.
SELECT * EXCLUDE (parts, lon, lat),
       CASE WHEN abs(lon) <= 180 AND abs(lat) <= 90 THEN lon END AS lon,
       CASE WHEN abs(lon) <= 180 AND abs(lat) <= 90 THEN lat END AS lat
FROM (
    SELECT *,
           regexp_extract(
               location,
               replace('^POINT\((#) (#)\)$', '#', '-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'),
               ['lon', 'lat']) AS parts,
           TRY_CAST(struct_extract(parts, 'lon') AS DOUBLE) AS lon,
           TRY_CAST(struct_extract(parts, 'lat') AS DOUBLE) AS lat,
           (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day,
           (timestamp AT TIME ZONE 'UTC')::DATE AS day
    FROM iot_log)
