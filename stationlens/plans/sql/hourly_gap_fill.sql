WITH hours AS (
    SELECT *, lead(kelvin) OVER later AS next_kelvin, date_diff('hour', hour, lead(hour) OVER later) AS span
    FROM (SELECT city, date_trunc('hour', observed_at) AS hour, avg(temperature) AS kelvin
          FROM feed_temperatures GROUP BY ALL)
    WINDOW later AS (PARTITION BY city ORDER BY hour)
)
SELECT city, hour AS hour_start, kelvin AS temperature, false AS filled FROM hours
UNION ALL
SELECT city, hour + to_hours(step), kelvin + (next_kelvin - kelvin) * step / span, true
FROM hours, range(1, 6) steps(step) WHERE step < span AND span <= 6
