SELECT DISTINCT ON (city, observed_at) city, observed_at, count(*) OVER day AS n,
       avg(temperature) OVER day AS t_mean, min(temperature) OVER day AS t_min, max(temperature) OVER day AS t_max
FROM feed_temperatures
WINDOW day AS (PARTITION BY city ORDER BY epoch_us(observed_at) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
