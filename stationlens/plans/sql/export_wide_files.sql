WITH cells AS (
    SELECT nation, strftime(observed_at, '%Y-%m') AS month, strftime(observed_at, '%Y-%m-%d %H:00:00') AS hour, city,
           temperature::VARCHAR::DECIMAL(5, 2)::VARCHAR AS cell
    FROM national_temperatures WHERE regexp_full_match(city, '[^,\r\n]+')
    QUALIFY row_number() OVER (PARTITION BY city, hour ORDER BY observed_at, reading_id DESC) = 1
),
names AS (SELECT DISTINCT nation, month, city FROM cells)
SELECT nation, month, 1 AS line_no, 'datetime,' || string_agg(city, ',' ORDER BY city) AS line
FROM names GROUP BY nation, month
UNION ALL
SELECT nation, month, 1 + row_number() OVER (PARTITION BY nation, month ORDER BY hour)::INT,
       hour || ',' || string_agg(coalesce(cell, ''), ',' ORDER BY city)
FROM (SELECT DISTINCT nation, month, hour FROM cells)
JOIN names USING (nation, month) LEFT JOIN cells USING (nation, month, hour, city)
GROUP BY nation, month, hour
