SELECT reading_id, city, ts_local, season FROM local_feed LEFT JOIN seasons ON month = month(ts_local)
