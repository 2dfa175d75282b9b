WITH new_zones AS (
    SELECT city, time_zone, clock FROM delivered_positions p, anchors a
    QUALIFY row_number() OVER (
        PARTITION BY city ORDER BY sqrt((p.lat - a.lat) ** 2 + (p.lon - a.lon) ** 2), anchor_no) = 1
)
SELECT DISTINCT reading_id, city, o.time_zone AS old_zone, n.time_zone AS new_zone,
       timezone(o.clock, timezone('UTC', observed_at)) AS old_local,
       timezone(n.clock, timezone('UTC', observed_at)) AS new_local
FROM readings JOIN new_zones n USING (city) LEFT JOIN city_zones o USING (city)
WHERE observed_at IS NOT NULL AND o.time_zone IS DISTINCT FROM n.time_zone
