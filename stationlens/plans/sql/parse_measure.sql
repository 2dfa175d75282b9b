SELECT file_name, line_no, column_no, raw, temperature, reason FROM archive_numbers
