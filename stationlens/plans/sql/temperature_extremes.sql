SELECT nation, year(ts_local)::INT AS year, kind, temperature, reading_id, city, ts_local
FROM local_temperatures JOIN city_nations USING (city), (VALUES ('highest', -1), ('lowest', 1)) kinds(kind, sign)
WHERE nation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nation, year, kind ORDER BY sign * temperature, observed_at, reading_id) = 1
