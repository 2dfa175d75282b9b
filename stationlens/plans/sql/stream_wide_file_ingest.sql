SELECT file_name, line_no, column_no, city, observed_at AS ts_utc, description FROM archive_descriptions
