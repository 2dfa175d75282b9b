SELECT nation, year, list(city ORDER BY rank) AS cities, list(difference ORDER BY rank) AS differences
FROM feed_ranks GROUP BY ALL
