-- The register of each machine from each instant on; all values are null after a removal.
SELECT *, CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS built
FROM (
    SELECT id, -9000000000000000000 AS since, NULL AS changed_at, NULL AS update_id,
           false AS removed, type, brand, year
    FROM first_entries
    UNION ALL
    SELECT id, epoch_us(changed_at), changed_at, update_id,
           removed, if(removed, NULL, type), if(removed, NULL, brand), if(removed, NULL, year)
    FROM equipment_updates
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1)
