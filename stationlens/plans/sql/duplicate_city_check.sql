SELECT measure, file_name, cities, len(list_distinct([name FOR name IN cities IF name <> '']))::INT AS n_distinct,
       coalesce(names, []) AS repeated, names IS NULL AS use_lookup
FROM headers
LEFT JOIN (SELECT measure, file_name, list(city ORDER BY city) AS names FROM repeated_names GROUP BY ALL)
    USING (measure, file_name)
