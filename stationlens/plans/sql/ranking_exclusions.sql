WITH listed AS (
    SELECT city,
           bool_and(file_name NOT IN (SELECT file_name FROM repeated_names WHERE measure = 'temperature')) AS trusted
    FROM header_names WHERE measure = 'temperature' AND city <> '' GROUP BY city
),
cities AS (
    SELECT listed.city, unnest([2016, 2017]) AS year, coalesce(k.nation, g.nation) AS nation,
           g.city IS NOT NULL AS placed,
           if(k.nation IS NOT NULL, 'lookup', if(g.nation IS NOT NULL, 'gazetteer', 'unresolved')) AS nation_source
    FROM listed LEFT JOIN known_nations k ON trusted AND k.city = listed.city
    LEFT JOIN nearest_places g ON g.city = listed.city
),
counted AS (
    SELECT city, year, nation, nation_source, if(placed, coalesce(summer_count, 0), NULL) AS summer_count,
           if(placed, coalesce(winter_count, 0), NULL) AS winter_count
    FROM cities LEFT JOIN archive_differences USING (city, year)
)
SELECT *, list_where(
    ['no_position', 'no_nation', 'no_summer', 'no_winter'],
    [summer_count IS NULL, nation IS NULL, summer_count IS NOT DISTINCT FROM 0, winter_count IS NOT DISTINCT FROM 0]
) AS reasons
FROM counted
