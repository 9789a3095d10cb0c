SELECT log_id, id, timestamp, previous_log_id, seconds, metres, speed FROM log_steps
