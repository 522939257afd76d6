-- Occurrences of every space-separated word.
SELECT word, count(*) AS n FROM (SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM text_lines) GROUP BY word
