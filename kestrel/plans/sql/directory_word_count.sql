-- Word counts over text lines and JSON lines read as text.
SELECT word, count(*) AS n FROM (
  SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM (SELECT line FROM text_lines UNION ALL SELECT line FROM user_records))
GROUP BY word
