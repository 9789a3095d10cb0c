SELECT DISTINCT load_day AS run_day FROM located_log
