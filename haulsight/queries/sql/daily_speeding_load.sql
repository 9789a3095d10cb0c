SELECT log_id, run_day, high_watermark, id, timestamp, location, speed FROM watermark_alerts
