SELECT a.entry_no, city, sqrt((a.lat - p.lat) ** 2 + (a.lon - p.lon) ** 2) AS distance
FROM city_attributes a JOIN positions p USING (city) WHERE isfinite(a.lat) AND isfinite(a.lon)
