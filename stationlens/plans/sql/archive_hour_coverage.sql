WITH days AS (
    SELECT city, clock, date_trunc('month', ts_local) AS start, ts_local::DATE, count(*) AS n,
           count(DISTINCT observed_at) FILTER (observed_at = date_trunc('hour', observed_at)) AS covered
    FROM local_descriptions GROUP BY ALL
),
lengths AS (
    SELECT clock, start, count(*)::INT AS expected_hours
    FROM (SELECT DISTINCT clock, start FROM days), range(-24, 33 * 24) hours(hour)
    WHERE date_trunc('month', timezone(clock, timezone('UTC', start + to_hours(hour)))) = start GROUP BY ALL
)
SELECT city, year(start)::INT AS year, month(start)::INT AS month, sum(n)::BIGINT AS n_readings,
       sum(covered)::INT AS covered_hours, expected_hours, count(*) FILTER (covered >= 18)::INT AS full_days
FROM days JOIN lengths USING (clock, start) GROUP BY ALL
