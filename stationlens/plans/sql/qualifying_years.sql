SELECT * FROM feed_clear_springs
