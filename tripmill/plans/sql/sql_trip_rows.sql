SELECT * FROM published_trips
