WITH weeks AS (
    SELECT city, year, season, sum(temperature) AS total, count(*) AS n
    FROM feed_midday GROUP BY city, year, season, floor((ts_local::DATE - DATE '1970-01-01') / 7)
),
pooled AS (
    SELECT city, year, season, sum(total) / sum(n) AS mean, sum(n) AS size, count(*) AS k FROM weeks GROUP BY ALL
),
errors AS (
    SELECT city, year,
           CASE WHEN min(k) > 1 THEN sqrt(sum(((total - n * mean) / size) ** 2 * k / (k - 1))) END AS standard_error
    FROM weeks JOIN pooled USING (city, year, season) GROUP BY ALL
)
SELECT nation, year, rank, city, difference, standard_error, difference - lead(difference) OVER ranking AS margin,
       margin > 2 * sqrt(standard_error ** 2 + lead(standard_error) OVER ranking ** 2) AS is_decisive
FROM feed_ranks JOIN errors USING (city, year)
WINDOW ranking AS (PARTITION BY nation, year ORDER BY rank)
