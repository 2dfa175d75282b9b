WITH months AS (
    SELECT city AS source, year(day)::INT AS year, month(day)::INT AS month, avg(mean) AS mean
    FROM (SELECT city, observed_at::DATE AS day, avg(temperature) AS mean FROM feed_temperatures GROUP BY ALL)
    GROUP BY ALL
),
sources AS (
    SELECT a.city, b.city AS source, sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2) AS distance,
           row_number() OVER (PARTITION BY a.city ORDER BY round(distance, 9), b.city) AS rank
    FROM positions a, positions b
    WHERE a.city NOT IN (SELECT source FROM months) AND b.city IN (SELECT source FROM months)
),
used AS (
    SELECT * FROM sources JOIN months USING (source)
    WINDOW of_month AS (PARTITION BY city, year, month ORDER BY rank)
    QUALIFY if(min(rank) OVER of_month <= 5, rank, row_number() OVER of_month) <= 5
)
SELECT city, year, month, weighted_avg(mean, 1 / greatest(distance, 0.01) ** 2) AS t_mean,
       count(*) AS n_sources, min(distance) AS distance
FROM used GROUP BY city, year, month
