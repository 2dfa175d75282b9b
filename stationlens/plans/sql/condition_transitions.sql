SELECT *, n / sum(n) OVER (PARTITION BY from_condition) AS share
FROM (
    SELECT a.description AS from_condition, b.description AS to_condition, count(*) AS n
    FROM current_readings a
    JOIN current_readings b ON a.station_id = b.station_id AND a.observed_at + INTERVAL 1 HOUR = b.observed_at
    WHERE a.description <> '' AND b.description <> '' GROUP BY ALL
)
