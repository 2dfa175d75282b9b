SELECT file_name, line_no, column_no, city, nation, time_zone, observed_at AS ts_utc, ts_local, temperature
FROM local_archive_temperatures JOIN city_nations USING (city)
