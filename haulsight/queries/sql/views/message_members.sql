-- The top-level members of each JSON object; of a repeated name the last.
SELECT message_id, publish_time, entry.key AS member, entry.value::VARCHAR AS token,
       CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
                       WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                       ELSE lower(entry.type) END AS json_type
FROM message_texts, json_each(object) AS entry
QUALIFY row_number() OVER (PARTITION BY message_id, entry.key ORDER BY entry.id DESC) = 1
