WITH highs AS (SELECT city, ts_local::DATE AS day, max(temperature) AS high FROM local_temperatures GROUP BY ALL),
thresholds AS (SELECT city, list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS threshold FROM highs GROUP BY city)
SELECT city, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS n_days, max(high) AS peak, threshold
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY city ORDER BY day)::INT AS run
    FROM highs JOIN thresholds USING (city) WHERE high > threshold
)
GROUP BY city, run, threshold HAVING n_days >= 3
