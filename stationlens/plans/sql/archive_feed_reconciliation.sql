SELECT city,
       count(DISTINCT observed_at) FILTER (a.temperature IS NOT NULL AND f.temperature IS NOT NULL) AS n_both,
       count(DISTINCT observed_at) FILTER (f.temperature IS NULL) AS n_archive_only,
       count(DISTINCT observed_at) FILTER (a.temperature IS NULL) AS n_feed_only,
       max(abs(a.temperature - f.temperature)) AS max_gap
FROM archive_temperatures a FULL JOIN feed_temperatures f USING (city, observed_at) GROUP BY ALL
