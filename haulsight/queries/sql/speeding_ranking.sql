SELECT type, (row_number() OVER (PARTITION BY type ORDER BY count(*) DESC, id))::INT AS place, id,
       count(*) AS alerts, max(speed) AS top_speed, count(*) / sum(count(*)) OVER (PARTITION BY type) AS share
FROM log_steps
WHERE speed > 40
GROUP BY type, id
QUALIFY place <= 10
