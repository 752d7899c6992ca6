SELECT * FROM upserted_zone_hour
