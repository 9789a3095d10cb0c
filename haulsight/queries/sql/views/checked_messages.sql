-- Each message once, with its reading and, if it is invalid, the reason.
SELECT *,
       CASE WHEN payload_bytes = 0 THEN 'empty'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN object IS NULL THEN 'not_json_object'
            WHEN coalesce(present, 0) < 5 THEN 'missing_field'
            WHEN well_typed < 5 THEN 'wrong_type'
            WHEN (epoch_seconds BETWEEN 0 AND 253402300799 AND id IS NOT NULL AND abs(lat) <= 90
                  AND abs(lon) <= 180 AND isfinite(fuel_level)) IS NOT TRUE THEN 'out_of_range' END AS reason
FROM message_texts
LEFT JOIN (
    SELECT message_id,
           count(*) FILTER (json_type != 'null') AS present,
           count(*) FILTER (json_type = 'integer' OR json_type = 'number' AND member NOT IN ('timestamp', 'id'))
               AS well_typed,
           TRY_CAST(max(token) FILTER (member = 'timestamp') AS BIGINT) AS epoch_seconds,
           TRY_CAST(max(token) FILTER (member = 'id') AS BIGINT) AS id,
           TRY_CAST(max(token) FILTER (member = 'x') AS DOUBLE) AS lat,
           TRY_CAST(max(token) FILTER (member = 'y') AS DOUBLE) AS lon,
           TRY_CAST(max(token) FILTER (member = 'fuel_level') AS DOUBLE) AS fuel_level
    FROM message_members
    WHERE member IN ('timestamp', 'id', 'x', 'y', 'fuel_level')
    GROUP BY message_id) USING (message_id)
