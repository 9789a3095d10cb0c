SELECT log_id, id, timestamp, location, speed FROM log_steps WHERE speed > 40
