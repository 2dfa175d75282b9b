SELECT * FROM feed_clear_days
