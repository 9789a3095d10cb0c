SELECT CASE grouping(type, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'type' ELSE 'fleet' END AS level, type, brand,
       sum(hours) AS hours, sum(km) AS km, sum(burn) AS burn,
       sum(burn) / sum(hours) AS burn_per_hour, sum(burn) / nullif(sum(km), 0) AS burn_per_km
FROM burn_steps
GROUP BY ROLLUP (type, brand)
HAVING count(*) > 0
