SELECT year, clear_spring, count(*) AS n_cities, avg(difference) AS mean_difference
FROM archive_differences JOIN archive_springs USING (city, year) WHERE difference IS NOT NULL GROUP BY ALL
