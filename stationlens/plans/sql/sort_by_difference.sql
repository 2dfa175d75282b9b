SELECT row_number() OVER (ORDER BY round(difference, 9) DESC, city, year) AS position, * FROM feed_differences
