WITH names AS (
    SELECT DISTINCT file_name, city,
           file_name NOT IN (SELECT file_name FROM repeated_names WHERE measure = 'temperature') AS use_lookup
    FROM header_names WHERE measure = 'temperature' AND city <> ''
)
SELECT file_name, names.city, coalesce(k.nation, g.nation) AS nation,
       CASE WHEN k.nation IS NOT NULL THEN 'lookup' WHEN g.nation IS NOT NULL THEN 'gazetteer'
            ELSE 'unresolved' END AS source
FROM names LEFT JOIN nearest_places g USING (city) LEFT JOIN known_nations k ON k.city = names.city AND use_lookup
