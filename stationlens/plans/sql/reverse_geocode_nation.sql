SELECT * FROM nearest_places
