-- The ten most frequent words, ties by word.
WITH c AS (SELECT word, count(*) AS n FROM (SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM text_lines) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n FROM c QUALIFY rank <= 10
