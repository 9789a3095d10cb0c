SELECT * FROM log_steps WHERE fuel_diff < -10
