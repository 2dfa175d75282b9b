WITH RECURSIVE steps AS (
    SELECT city, year(observed_at)::INT AS year, month(observed_at)::INT AS month, list(temperature) AS kept, 0 AS step
    FROM feed_temperatures GROUP BY 1, 2, 3
    UNION ALL
    SELECT city, year, month, [kelvin FOR kelvin IN kept IF abs(kelvin - mean) <= reach], step + 1
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) + 0.001 AS reach FROM steps)
    WHERE greatest(list_max(kept) - mean, mean - list_min(kept)) > reach
)
SELECT city, year, month, min(len(kept)) AS n_kept, max(len(kept)) - n_kept AS n_removed,
       arg_max(list_avg(kept), step) AS t_mean, max(step) AS rounds
FROM steps GROUP BY 1, 2, 3
