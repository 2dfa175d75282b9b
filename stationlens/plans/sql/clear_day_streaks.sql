SELECT city, min(local_date) AS first_date, max(local_date) AS last_date, count(*)::INT AS n_days
FROM (SELECT *, local_date - row_number() OVER (PARTITION BY city ORDER BY local_date)::INT AS run FROM feed_clear_days)
GROUP BY city, run
