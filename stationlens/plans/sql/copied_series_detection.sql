WITH points AS (
    SELECT *, count(*) OVER (PARTITION BY city, date_trunc('month', observed_at)) AS n
    FROM (SELECT DISTINCT city, observed_at, temperature FROM archive_temperatures)
)
SELECT a.city AS city_a, b.city AS city_b, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
       a.n AS n_a, b.n AS n_b, count(*) AS n_shared
FROM points a JOIN points b USING (observed_at, temperature) WHERE a.city < b.city
GROUP BY ALL HAVING n_shared >= 24 AND 5 * n_shared >= 4 * (n_a + n_b - n_shared)
