SELECT city, year(day)::INT AS year, month(day)::INT AS month, count(*) AS n_days,
       count(*) FILTER (low < 273.15) AS frost_days,
       sum(greatest(291.15 - mean, 0)) AS heating, sum(greatest(mean - 291.15, 0)) AS cooling
FROM (
    SELECT city, ts_local::DATE AS day, avg(temperature) AS mean, min(temperature) AS low
    FROM local_temperatures GROUP BY ALL
)
GROUP BY ALL
