SELECT id, type, brand, built AS year, register_rows, variants
FROM first_entries
JOIN (
    SELECT id, count(*) AS register_rows, count(DISTINCT struct_pack(type, brand, year)) AS variants
    FROM equipment
    GROUP BY id) USING (id)
