SELECT station_id, min(observed_at) AS first_observed, max(observed_at) AS last_observed, count(*) AS n_readings,
       temperature
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY observed_at)
              - row_number() OVER (PARTITION BY station_id, temperature ORDER BY observed_at) AS run
    FROM current_readings WHERE temperature BETWEEN 173.15 AND 373.15
)
GROUP BY station_id, temperature, run HAVING n_readings >= 6
