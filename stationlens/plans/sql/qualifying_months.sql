SELECT city, year(day)::INT AS year, month(day)::INT AS month, count(*) FILTER (n >= 18)::INT AS observed_days,
       count(*) FILTER (n_clear >= 18)::INT AS clear_days, clear_days >= 15 AS qualifies
FROM (
    SELECT city, ts_local::DATE AS day, count(*) AS n, count(*) FILTER (description = 'sky is clear') AS n_clear
    FROM local_feed WHERE description <> '' GROUP BY ALL
)
GROUP BY 1, 2, 3
