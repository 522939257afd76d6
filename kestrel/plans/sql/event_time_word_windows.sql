WITH r AS (SELECT DISTINCT * FROM word_messages),
words AS (SELECT event_ts, unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word FROM r WHERE event_ts IS NOT NULL),
k AS (SELECT unnest(range(0, 3)) AS k),
win AS (SELECT (epoch_us(event_ts) // 240000000 - k.k) * 240000000 AS s, epoch_us(event_ts) AS e, word FROM words, k)
-- Word counts per 10-minute window sliding by 4 minutes, by production time.
SELECT to_timestamp(s // 1000000) AS window_start, to_timestamp((s + 600000000) // 1000000) AS window_end, word, count(*) AS n
FROM win WHERE e < s + 600000000 GROUP BY s, word
