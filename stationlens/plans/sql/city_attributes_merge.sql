SELECT city, coalesce(d.lat, p.lat) AS lat, coalesce(d.lon, p.lon) AS lon,
       CASE WHEN p.lat IS NULL THEN 'inserted' WHEN d.lat <> p.lat OR d.lon <> p.lon THEN 'moved'
            ELSE 'unchanged' END AS change
FROM positions p FULL JOIN delivered_positions d USING (city)
