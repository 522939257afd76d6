WITH r AS (SELECT DISTINCT * FROM word_messages)
-- Each occurrence counted once in each of its three windows.
SELECT word, 3 * count(*) AS n FROM (SELECT unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word FROM r) GROUP BY word
