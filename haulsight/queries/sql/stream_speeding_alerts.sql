SELECT message_id, id, timestamp, lon, lat, speed FROM forward_steps WHERE speed > 40
