SELECT here.log_id, here.id, here.timestamp, here.location, here.speed AS speed_in, next.speed AS speed_out,
       2 * 6371010 * asin(sqrt(pow(sin(radians(next.lat - here.lat0) / 2), 2)
           + cos(radians(here.lat0)) * cos(radians(next.lat))
           * pow(sin(radians(next.lon - here.lon0) / 2), 2)))
           / ((epoch_us(next.timestamp) - epoch_us(here.previous_at)) // 1000000) AS speed_past
FROM track_steps AS here JOIN track_steps AS next ON next.id = here.id AND next.position = here.position + 1
WHERE speed_in > 40 AND speed_out > 40 AND speed_past <= 40
