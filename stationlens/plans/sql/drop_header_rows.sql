SELECT file_name, line_no, line FROM description_lines
QUALIFY line <> arg_min(line, line_no) OVER (PARTITION BY file_name)
