WITH globe AS (
    SELECT city, time_zone,
           sqrt((cos(radians(p.lat)) * cos(radians(p.lon)) - cos(radians(a.lat)) * cos(radians(a.lon))) ** 2
                + (cos(radians(p.lat)) * sin(radians(p.lon)) - cos(radians(a.lat)) * sin(radians(a.lon))) ** 2
                + (sin(radians(p.lat)) - sin(radians(a.lat))) ** 2) AS chord
    FROM positions p, zone_anchors a
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY round(chord, 9), anchor_no) = 1
)
SELECT city, plane.time_zone, globe.time_zone AS spherical_zone, 2 * 6371 * asin(chord / 2) AS kilometres
FROM city_zones plane JOIN globe USING (city) WHERE plane.time_zone <> globe.time_zone
