WITH tables AS (
    SELECT nation,
           ['Nation: ' || nation || '   Ranking Year 2017', repeat('-', 57),
            printf('%4s %15s %10s %10s %s ', 'RANK', 'CITY', 'VALUE', 'YEAR', '2016'), repeat('-', 57)]
           || list(printf('%4d %s %10s %10s ', rank, repeat(' ', 15 - length(city)) || city,
                          round(difference::DECIMAL(18, 9), 2)::VARCHAR, coalesce(previous_rank::VARCHAR, '-'))
                   ORDER BY rank)
           || [repeat('-', 57)] AS lines
    FROM feed_leaders GROUP BY nation
)
SELECT nation, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM tables
