SELECT reading_id, city, observed_at, time_zone, nation, ts_local, season, hour(ts_local) BETWEEN 12 AND 15 AS midday
FROM (
    SELECT *, timezone(clock, timezone('UTC', observed_at)) AS ts_local
    FROM readings LEFT JOIN city_zones USING (city) LEFT JOIN city_nations USING (city)
) LEFT JOIN seasons ON month = month(ts_local)
