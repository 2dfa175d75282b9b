SELECT station_id, count(*) AS n_rows, count(DISTINCT reading_id) AS n_messages,
       count(DISTINCT reading_id) FILTER (city IS NULL OR city = '') AS n_no_city,
       count(DISTINCT reading_id) FILTER (observed_at IS NULL) AS n_no_time,
       count(DISTINCT reading_id) FILTER (temperature IS NULL) AS n_missing,
       count(DISTINCT reading_id) FILTER (temperature NOT BETWEEN 173.15 AND 373.15) AS n_invalid,
       count(DISTINCT reading_id) FILTER (received_at > observed_at + INTERVAL 1 HOUR) AS n_late,
       n_messages - n_no_time - count(DISTINCT observed_at) AS n_corrections,
       min(observed_at) AS first_observed, max(observed_at) AS last_observed
FROM readings GROUP BY station_id
