SELECT city, lat, lon, time_zone, nation, nation_source
FROM (SELECT city FROM readings UNION SELECT city FROM header_names)
LEFT JOIN positions USING (city) LEFT JOIN city_zones USING (city) LEFT JOIN city_nations USING (city)
WHERE city <> ''
