SELECT description, year, city, min(days)::INT AS min_days
FROM (
    SELECT description, year(ts_local)::INT AS year, city, month(ts_local), count(DISTINCT day(ts_local)) AS days
    FROM local_feed WHERE description <> '' AND month(ts_local) IN (3, 4, 5) GROUP BY ALL
)
WHERE days >= 15 GROUP BY ALL HAVING count(*) = 3
