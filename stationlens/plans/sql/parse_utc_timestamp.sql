SELECT file_name, line_no, observed_at, fault FROM body_lines WHERE measure = 'temperature'
