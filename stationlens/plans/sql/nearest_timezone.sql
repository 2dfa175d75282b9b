SELECT city, anchor_no, time_zone, distance FROM city_zones
