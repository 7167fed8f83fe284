SELECT file_name, line_no, line, reason
FROM {{parsed_lines}} WHERE NOT blank AND reason IS NOT NULL
