SELECT site, (arrived_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS loads, count(DISTINCT id) AS machines,
       avg(seconds) AS mean_leg_seconds,
       avg(fuel_used) FILTER (fuel_used BETWEEN 0 AND 100) AS mean_leg_fuel
FROM haul_legs JOIN work_zones ON zone_id = load_zone_id
GROUP BY ALL
