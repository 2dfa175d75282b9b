SELECT nation, count(DISTINCT city) AS n_cities, count(DISTINCT station_id) AS n_stations, count(*) AS n_readings
FROM readings LEFT JOIN city_nations USING (city) GROUP BY ALL
