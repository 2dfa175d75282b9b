SELECT nation, time_bucket(INTERVAL 3 HOUR, observed_at) - to_hours(back) AS window_start, count(*) AS n,
       avg(temperature) AS t_mean, min(temperature) AS t_min, max(temperature) AS t_max
FROM national_temperatures, unnest([0, 3]) starts(back)
WHERE received_at <= observed_at + INTERVAL 48 HOUR GROUP BY ALL
