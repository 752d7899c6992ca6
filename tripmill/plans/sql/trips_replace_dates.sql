SELECT * EXCLUDE (run_stamp) FROM replaced_trips
