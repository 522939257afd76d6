-- Distinct words, longest first, ties by word.
WITH d AS (SELECT DISTINCT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM text_lines)
SELECT word, CAST(length(word) AS INT) AS length, row_number() OVER (ORDER BY length(word) DESC, word) AS pos FROM d
