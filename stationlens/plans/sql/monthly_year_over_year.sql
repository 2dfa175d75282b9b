WITH means AS (
    SELECT city, year(ts_local)::INT AS year, month(ts_local)::INT AS month, nation, avg(temperature) AS t_mean
    FROM local_temperatures JOIN city_nations USING (city) WHERE hour(ts_local) BETWEEN 12 AND 15 GROUP BY ALL
)
SELECT *,
       (SELECT t_mean FROM means o WHERE o.city = m.city AND o.month = m.month AND o.year = m.year - 1)
           AS previous_mean,
       (SELECT avg(t_mean) FROM means o WHERE o.nation = m.nation AND o.month = m.month AND o.year = m.year)
           AS nation_mean
FROM means m
