WITH marked AS (
    SELECT station_id, observed_at,
           observed_at > lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) + INTERVAL 36 HOUR
               AS opens
    FROM readings WHERE observed_at IS NOT NULL
)
SELECT station_id, min(observed_at) AS first_observed, max(observed_at) AS last_observed, count(*) AS n_rows
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY observed_at) AS session FROM marked)
GROUP BY station_id, session
