-- Occurrences of every word of the documents, texts cut into lines and lines into words.
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word
      FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents))
WHERE word <> ''
GROUP BY word
