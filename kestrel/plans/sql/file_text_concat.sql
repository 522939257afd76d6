-- Each file's lines concatenated in line order.
SELECT file_name, coalesce(string_agg(line, '' ORDER BY line_no), '') AS text, count(*) AS n_lines
FROM text_lines GROUP BY file_name
