SELECT year, list(city ORDER BY city) AS cities FROM archive_springs WHERE clear_spring GROUP BY year
