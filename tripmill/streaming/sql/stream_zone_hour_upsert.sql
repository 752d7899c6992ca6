SELECT * EXCLUDE (report_date) FROM zone_hour
