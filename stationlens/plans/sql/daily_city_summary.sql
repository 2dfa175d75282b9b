WITH days AS (
    SELECT city, ts_local::DATE AS local_date, description,
           CASE WHEN temperature BETWEEN 173.15 AND 373.15 THEN temperature END AS kelvin
    FROM local_feed
),
favourites AS (
    SELECT city, local_date, description AS prevailing FROM days WHERE description <> '' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY city, local_date ORDER BY count(*) DESC, description) = 1
)
SELECT city, local_date, count(*) AS n_rows, count(kelvin) AS n_valid, min(kelvin) AS t_min, max(kelvin) AS t_max,
       avg(kelvin) AS t_mean, prevailing
FROM days LEFT JOIN favourites USING (city, local_date) GROUP BY ALL
