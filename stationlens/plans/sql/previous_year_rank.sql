SELECT city, nation, now.rank, earlier.rank AS previous_rank, earlier.rank - now.rank AS places_gained
FROM (SELECT * FROM feed_ranks WHERE year = 2017) now
FULL JOIN (SELECT * FROM feed_ranks WHERE year = 2016) earlier USING (city, nation)
