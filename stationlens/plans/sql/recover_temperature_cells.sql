WITH proposals AS (
    SELECT *, 'unit_suffix' AS repair, try_cast(raw[:-2] AS DOUBLE) AS kelvin
    FROM archive_numbers, number WHERE reason = 'not_number' AND regexp_full_match(raw, pattern || 'K')
    UNION ALL BY NAME
    SELECT *, 'celsius' AS repair, temperature + 273.15 AS kelvin FROM archive_numbers WHERE reason = 'out_of_range'
    UNION ALL BY NAME
    SELECT *, 'lost_point' AS repair, temperature / 10 ** (floor(log10(temperature)) - 2) AS kelvin
    FROM archive_numbers WHERE temperature >= 1000
),
days AS (SELECT city, observed_at::DATE AS day, avg(temperature) AS mean FROM archive_temperatures GROUP BY ALL)
SELECT file_name, line_no, column_no, p.city, observed_at, raw, repair, kelvin AS temperature,
       CASE round(abs(kelvin - avg(mean)), 9) <= 15
           WHEN true THEN 'confirmed' WHEN false THEN 'contradicted' ELSE 'unconfirmed' END AS status
FROM proposals p LEFT JOIN days ON days.city = p.city AND abs(day - observed_at::DATE) <= 3
WHERE kelvin BETWEEN 173.15 AND 373.15 GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
