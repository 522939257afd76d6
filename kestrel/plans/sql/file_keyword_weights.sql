-- Count of each word in each file times ln(all files / files with the word).
WITH w AS (SELECT file_name, unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM text_lines),
c AS (SELECT file_name, word, count(*) AS n FROM w GROUP BY ALL),
f AS (SELECT word, count(*) AS files FROM c GROUP BY word)
SELECT file_name, word, n, files, n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files) AS weight FROM c JOIN f USING (word)
