WITH days AS (
    SELECT city, observed_at::DATE AS utc_date, avg(temperature) AS t_mean
    FROM feed_temperatures SEMI JOIN positions USING (city) GROUP BY ALL
),
reporting AS (SELECT * FROM positions SEMI JOIN days USING (city)),
neighbours AS (
    SELECT a.city, b.city AS neighbour FROM reporting a JOIN reporting b ON a.city <> b.city
    QUALIFY row_number() OVER (
        PARTITION BY a.city ORDER BY round(sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2), 9), b.city) <= 5
)
SELECT own.*, count(other.t_mean)::INT AS n_neighbours, median(other.t_mean) AS neighbour_median
FROM days own LEFT JOIN neighbours USING (city)
LEFT JOIN days other ON other.city = neighbour AND other.utc_date = own.utc_date
GROUP BY ALL
