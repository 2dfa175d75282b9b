SELECT reading_id, city, year(ts_local)::INT AS year, month(ts_local)::INT AS month, day(ts_local)::INT AS day,
       hour(ts_local)::INT AS hour
FROM local_feed
