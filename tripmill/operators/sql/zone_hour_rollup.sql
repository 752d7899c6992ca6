SELECT * FROM zone_hour
