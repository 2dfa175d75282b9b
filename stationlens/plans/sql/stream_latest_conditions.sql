WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY observed_at, received_at, reading_id) AS place,
           temperature BETWEEN 173.15 AND 373.15 AS plausible
    FROM readings WHERE city IS NOT NULL AND observed_at IS NOT NULL
)
SELECT city, arg_max(temperature, place) FILTER (plausible) AS temperature,
       max(observed_at) FILTER (plausible) AS temperature_at,
       arg_max(description, place) FILTER (description <> '') AS description,
       max(observed_at) FILTER (description <> '') AS description_at
FROM ordered GROUP BY city
