-- Word counts per file.
SELECT file_name, word, count(*) AS n FROM (SELECT file_name, unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM text_lines)
GROUP BY file_name, word
