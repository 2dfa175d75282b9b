SELECT file_name, line_no, string_split(line, ',') AS fields FROM temperature_lines
