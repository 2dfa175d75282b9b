SELECT nation, year(ts_local)::INT AS year, month(ts_local)::INT AS month, count(*) AS n, avg(temperature) AS t_mean,
       stddev_samp(temperature) AS t_stddev, min(temperature) AS t_min, max(temperature) AS t_max
FROM local_temperatures JOIN city_nations USING (city) WHERE nation IS NOT NULL
GROUP BY ROLLUP (1, 2, 3) HAVING count(*) > 0
