-- Each message once. DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so they are ruled out here.
SELECT message_id, publish_time, deliveries, payload_bytes, text,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN text END AS object
FROM (
    SELECT message_id, publish_time, count(*) AS deliveries,
           coalesce(octet_length(payload), 0) AS payload_bytes, TRY(decode(payload)) AS text
    FROM gps_messages
    GROUP BY message_id, publish_time, payload)
