SELECT file_name, n_lines, count(temperature) AS n_readings, count(DISTINCT city) AS n_cities,
       min(observed_at) AS first_utc, max(observed_at) AS last_utc, avg(temperature) AS mean_temperature
FROM (SELECT file_name, count(*) AS n_lines FROM temperature_lines GROUP BY ALL)
LEFT JOIN archive_temperatures USING (file_name)
GROUP BY ALL
