WITH RECURSIVE links AS (
    SELECT a.city, b.city AS other FROM positions a, positions b
    WHERE round(sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2), 9) <= 0.02
),
reached AS (
    SELECT city, other FROM links
    UNION SELECT reached.city, links.other FROM reached JOIN links ON links.city = reached.other
)
SELECT city, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY city
