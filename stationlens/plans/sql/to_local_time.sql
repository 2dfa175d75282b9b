SELECT reading_id, city, observed_at, time_zone, ts_local FROM local_feed
