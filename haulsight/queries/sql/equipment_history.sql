SELECT id, (count(*) FILTER (NOT removed) OVER w)::INT AS version,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to, type, brand, year
FROM (
    SELECT *, struct_pack(removed, type, brand, year) AS state
    FROM register_states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY since))
WINDOW w AS (PARTITION BY id ORDER BY since)
QUALIFY NOT removed
