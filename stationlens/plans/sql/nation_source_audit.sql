SELECT city, k.nation AS known_nation, g.nation AS geocoded_nation, distance,
       CASE WHEN lower(trim(k.nation, ' ')) = lower(trim(g.nation, ' ')) THEN 'spelling' ELSE 'conflict' END AS kind
FROM known_nations k JOIN nearest_places g USING (city) WHERE k.nation <> g.nation
