WITH months AS (
    SELECT year(local_date)::INT AS year, min_readings, min_days, city, month(local_date),
           count(*) FILTER (n_clear >= min_readings) AS clear_days
    FROM archive_days, unnest([12, 15, 18, 21, 24]) r(min_readings), unnest([10, 15, 20, 25]) d(min_days)
    WHERE n_clear > 0 AND month(local_date) IN (3, 4, 5) GROUP BY ALL
)
SELECT year, min_readings, min_days, count(*) FILTER (good_months = 3) AS n_cities
FROM (
    SELECT year, min_readings, min_days, city, count(*) FILTER (clear_days >= min_days) AS good_months
    FROM months GROUP BY ALL
)
GROUP BY ALL
