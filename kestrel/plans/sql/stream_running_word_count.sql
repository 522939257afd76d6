WITH r AS (SELECT DISTINCT * FROM word_messages)
-- Occurrences of every word over the distinct records.
SELECT word, count(*) AS n FROM (SELECT unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word FROM r) GROUP BY word
