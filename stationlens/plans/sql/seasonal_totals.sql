SELECT * FROM feed_totals
