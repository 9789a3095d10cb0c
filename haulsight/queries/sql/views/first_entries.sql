-- The register entry that counts for each machine.
SELECT *, CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS built
FROM equipment
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY type NULLS LAST, brand NULLS LAST, year NULLS LAST) = 1
