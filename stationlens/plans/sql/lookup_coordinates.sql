SELECT city, n_readings, p.entry_no, p.lat, p.lon, count(a.entry_no) AS n_entries,
       count(DISTINCT (a.lat, a.lon)) FILTER (isfinite(a.lat) AND isfinite(a.lon)) AS n_positions
FROM (SELECT city, count(*) AS n_readings FROM readings WHERE city IS NOT NULL GROUP BY ALL)
LEFT JOIN positions p USING (city) LEFT JOIN city_attributes a USING (city)
GROUP BY ALL
