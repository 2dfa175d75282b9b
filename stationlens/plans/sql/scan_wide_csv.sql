SELECT file_name, line_no, observed_at, cities, cells
FROM body_lines JOIN headers USING (measure, file_name)
WHERE measure = 'temperature' AND observed_at IS NOT NULL
