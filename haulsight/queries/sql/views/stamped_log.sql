SELECT * FROM located_log WHERE id IS NOT NULL AND timestamp IS NOT NULL
