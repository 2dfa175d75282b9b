WITH ranks AS (
    SELECT *, row_number() OVER (PARTITION BY nation, year ORDER BY round(difference, 9) DESC, city)::INT AS rank
    FROM (
        SELECT city, year, difference,
               CASE WHEN city IN (SELECT city FROM header_names SEMI JOIN repeated_names USING (measure, file_name)
                                  WHERE measure = 'temperature')
                    THEN geocoded.nation ELSE usual.nation END AS nation
        FROM archive_differences JOIN nearest_places geocoded USING (city) JOIN city_nations usual USING (city)
    )
    WHERE difference IS NOT NULL AND nation IS NOT NULL
)
SELECT now.nation, now.rank, now.city, now.difference, earlier.rank AS previous_rank
FROM ranks now LEFT JOIN ranks earlier ON earlier.city = now.city AND earlier.year = 2016
WHERE now.year = 2017 AND now.rank <= 3
