SELECT * FROM feed_leaders
