-- The first twenty lines by file name and line number.
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INT) AS pos, file_name, line_no, line
FROM text_lines QUALIFY pos <= 20
