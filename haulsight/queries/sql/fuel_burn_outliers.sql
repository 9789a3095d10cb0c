SELECT *, median(burn_per_hour) OVER (PARTITION BY type) AS type_median, burn_per_hour > 1.5 * type_median AS outlier
FROM (SELECT id, type, sum(burn) / sum(hours) AS burn_per_hour FROM burn_steps GROUP BY id, type)
