SELECT id, steps.type, day, hours, km, burn,
       per_hour * hours + per_km * km AS expected_burn,
       burn - expected_burn AS unexplained
FROM (
    SELECT id, type, day, sum(hours) AS hours, sum(km) AS km, sum(burn) AS burn
    FROM burn_steps
    GROUP BY id, type, day) AS steps
LEFT JOIN fuel_burn_model AS model ON steps.type IS NOT DISTINCT FROM model.type
