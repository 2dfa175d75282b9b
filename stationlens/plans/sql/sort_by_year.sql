SELECT row_number() OVER (ORDER BY year, city) AS position, year, city FROM feed_clear_springs
