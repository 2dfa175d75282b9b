SELECT city, row_number() OVER (PARTITION BY city ORDER BY round(distance, 9), neighbour)::INT AS rank,
       neighbour, distance
FROM (
    SELECT a.city, b.city AS neighbour, sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2) AS distance
    FROM positions a JOIN positions b ON a.city <> b.city
)
QUALIFY rank <= 5
