SELECT row_number() OVER (ORDER BY year)::INT AS line_no, year,
       'Year: ' || year || '  Cities: <  ' || string_agg(city || '   ', '' ORDER BY city) || '>' AS line
FROM feed_clear_springs GROUP BY year
