SELECT * FROM feed_ranks
