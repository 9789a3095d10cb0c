SELECT log_id, id, stored.type AS old_type, stored.brand AS old_brand, stored.year AS old_year,
       entry.type, entry.brand, entry.built AS year
FROM iot_log AS stored JOIN first_entries AS entry USING (id)
WHERE stored.type IS DISTINCT FROM entry.type
   OR stored.brand IS DISTINCT FROM entry.brand
   OR stored.year IS DISTINCT FROM entry.built
