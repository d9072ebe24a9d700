SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_index, line_no, line_text
FROM application_lines
WHERE line_no > 0 AND line_text <> ''
QUALIFY record_index < 100
