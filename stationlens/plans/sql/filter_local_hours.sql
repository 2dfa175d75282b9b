SELECT reading_id, city, ts_local FROM local_feed WHERE hour(ts_local) BETWEEN 12 AND 15
