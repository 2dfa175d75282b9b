SELECT measure, file_name, header_no AS line_no, column_no,
       CASE WHEN city = '' THEN 'empty_name' ELSE 'no_position' END AS reason, city AS raw
FROM header_names WHERE city = '' OR city NOT IN (SELECT city FROM positions)
UNION ALL
SELECT measure, file_name, line_no, 0, fault, line FROM body_lines WHERE fault IS NOT NULL
UNION ALL
SELECT 'temperature', file_name, line_no, column_no, reason, raw FROM archive_numbers WHERE reason IS NOT NULL
