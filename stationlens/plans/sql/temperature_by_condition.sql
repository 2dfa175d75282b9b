SELECT city, description, count(*) AS n_moments, count(kelvin) AS n_matched,
       avg(kelvin) AS t_mean, min(kelvin) AS t_min, max(kelvin) AS t_max
FROM (SELECT DISTINCT city, observed_at, description FROM archive_descriptions)
LEFT JOIN (SELECT city, observed_at, avg(temperature) AS kelvin FROM archive_temperatures GROUP BY ALL)
    USING (city, observed_at)
GROUP BY ALL
