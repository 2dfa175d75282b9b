SELECT *, row_number() OVER (PARTITION BY city, season ORDER BY round(t_mean, 9) DESC, hour) = 1 AS is_peak
FROM (
    SELECT city, season, hour(ts_local)::INT AS hour, count(*) AS n, avg(temperature) AS t_mean
    FROM local_temperatures JOIN seasons ON month = month(ts_local) GROUP BY ALL
)
