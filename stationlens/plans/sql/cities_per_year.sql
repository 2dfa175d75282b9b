SELECT year, part_no, list(city ORDER BY city) AS cities
FROM (
    SELECT *, ceil(row_number() OVER (PARTITION BY year ORDER BY city) / 10000)::INT AS part_no FROM feed_clear_springs
)
GROUP BY year, part_no
