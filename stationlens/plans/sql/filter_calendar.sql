SELECT reading_id, city, ts_local FROM local_feed JOIN seasons ON month = month(ts_local)
WHERE year(ts_local) IN (2016, 2017)
