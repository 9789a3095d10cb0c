SELECT id, type, brand, year, update_id, changed_at
FROM register_states
QUALIFY row_number() OVER (PARTITION BY id ORDER BY since DESC) = 1 AND NOT removed
