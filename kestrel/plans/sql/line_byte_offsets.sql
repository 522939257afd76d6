-- Byte offset of every line in its file, lines ending in one newline byte.
SELECT file_name, line_no,
       CAST(coalesce(sum(strlen(line) + 1) OVER (PARTITION BY file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_offset, line
FROM text_lines
